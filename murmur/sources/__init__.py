"""Readers of the message log, the labelled corpus and the stored tables."""

from murmur.sources.messages import read_messages, write_messages
from murmur.sources.tables import read_corpus, read_table

__all__ = ["read_messages", "write_messages", "read_corpus", "read_table"]
