import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from murmur.llm import bpe, packing, repeats, wavelet, winnowing
from murmur.session import new_run_dir

# texts made up for the tests, odd ones included
ODD = [
    None, "", " ", "a", "a" * 300, "  two  spaces\n\n\t tab ", "<|endoftext|>x<|endoftext|>", "it's I'LL 12345 ½ ٣٤",
    "ΑΣ ΟΔΟΣ. İstanbul é", "🙂👩‍👩‍👧 𝒳𝒴", "日本語のテキスト。", "\x00\x01 \x7f", "word " * 3000,
]


def table(spark, texts):
    """Rows with an extra column whose name clashes with a result's."""
    rows = [(k, t, "kept") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def vocabulary(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def test_prefix_encoder_equals_merges_in_order(spark):
    path, library = vocabulary("byte_bpe_50k.json")
    random.seed(1)
    letters = ["a", "b", " ", "é", "1", "\n", "'", "s", "Ж", "aa", "the", "ing", "🙂"]
    texts = ODD + ["".join(random.choices(letters, k=40)) for _ in range(300)]
    found = bpe.decode_ids(bpe.encode_texts(table(spark, texts), path), path).orderBy("doc_id").collect()
    for text, row in zip(texts, found):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_encoding_an_empty_table_gives_no_rows(spark):
    path, _ = vocabulary("byte_bpe_50k.json")
    assert bpe.encode_texts(table(spark, []), path).count() == 0


@pytest.mark.parametrize("lengths", [[], [2048], [1, 1, 1], [2000] * 5 + [48] * 5, list(range(1, 2049, 7))])
def test_sequences_hold_every_piece_once_without_gaps(lengths):
    lengths = np.array(lengths, np.int64)
    sequence, offset = packing.best_two_fit(lengths, 2048)
    for number in set(sequence):
        own = np.flatnonzero(sequence == number)
        own = own[np.argsort(offset[own])]
        assert offset[own].tolist() == (np.cumsum(lengths[own]) - lengths[own]).tolist()
        assert lengths[own].sum() <= 2048
    assert len(set(sequence)) <= -(-lengths.sum() // 2048) * 1.02 + 1


def test_two_pieces_replace_the_smallest_when_they_fit_better():
    sequence, _ = packing.best_two_fit(np.array([60, 30, 21, 18]), 100)
    assert sequence[0] == sequence[2] == sequence[3] != sequence[1]


def test_packing_cuts_only_long_documents(spark):
    path, library = vocabulary("byte_bpe_50k.json")
    docs = table(spark, ODD)
    packed = packing.pack(packing.tokenized_pieces(docs, path), packing.pieces_at_most(docs)).toPandas()
    for doc, text in enumerate(ODD):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = packed[packed["doc_id"] == doc].sort_values("piece")
        assert own["length"].sum() == len(ids) and (len(own) == 1 or len(ids) > 2048)
        for piece in own.itertuples():
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start : piece.start + piece.length].tobytes())


def test_wavelet_matrix_answers_like_the_plain_list():
    rng = np.random.default_rng(2)
    ids = np.append(rng.integers(0, 50, 3000), [65535, 0])
    matrix = wavelet.WaveletMatrix.build(ids)
    assert matrix.tokens().tolist() == ids.tolist()
    assert [matrix.access(k) for k in (0, 511, 512, 3001)] == ids[[0, 511, 512, 3001]].tolist()
    places = np.flatnonzero(ids == 7)
    assert matrix.count(7) == len(places) and matrix.count(7, 1000) == (places < 1000).sum()
    assert [matrix.find(7, k) for k in range(len(places))] == places.tolist()
    assert matrix.find(7, len(places)) == -1 and matrix.count(60000) == 0
    assert wavelet.WaveletMatrix.build(np.zeros(0, int)).tokens().tolist() == []


def test_token_files_round_trip_in_order(spark):
    path, library = vocabulary("word_bpe_49k.json")
    folder = new_run_dir(spark, "test-token-files")
    wavelet.write_token_files(table(spark, ODD), folder, path)
    start = 0
    for text, row in zip(ODD, wavelet.read_token_files(spark, folder, with_ids=True).orderBy("start").collect()):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)


def kept_by_hand(texts):
    seen, results = {}, []
    for doc, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - 12):
            if seen.setdefault(tuple(words[at : at + 13]), doc) < doc:
                gone.update(range(at, at + 13))
        results.append((len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return results


def test_repeated_passages_go_from_later_documents(spark):
    random.seed(4)
    passage = " ".join(f"p{k}" for k in range(30))
    texts = ODD + ["x y " + passage, passage + " z", passage[:40], "x y " + passage]
    texts += [" ".join(random.choices("ab", k=60)) for _ in range(30)]
    found = repeats.remove_repeats(table(spark, texts)).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_removed"], r["kept_text"]) for r in found] == kept_by_hand(texts)
    assert repeats.remove_repeats(table(spark, [])).count() == 0


def test_repeats_do_not_depend_on_the_number_of_groups(spark, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_WINDOWS", 50)
    random.seed(6)
    texts = [" ".join(random.choices(["of", "the", "b", "c"], k=80)) for _ in range(40)]
    texts += texts[:5]
    found = repeats.remove_repeats(table(spark, texts).repartition(7)).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_removed"], r["kept_text"]) for r in found] == kept_by_hand(texts)


def test_a_frequent_prefix_is_spread_over_groups(spark, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_WINDOWS", 1500)
    random.seed(7)
    texts = [" ".join("the" if random.random() < 0.7 else f"w{random.randrange(500)}" for _ in range(90)) for _ in range(300)]
    docs = table(spark, texts + texts[:9])
    runs = repeats.dealt_runs(docs).toPandas()
    assert runs.groupby("prefix")["windows"].sum().max() <= 1500
    assert runs.groupby("area")["windows"].sum().max() <= 4 * 1500
    found = repeats.remove_repeats(docs).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_removed"], r["kept_text"]) for r in found] == kept_by_hand(texts + texts[:9])


def test_six_shared_words_share_a_fingerprint_hash(spark):
    shared = "one two three four five six"
    texts = [f"a b c {shared} d e", f"{shared} x y z w", None, "", "single", f"a b c {shared} d e"]
    rows = winnowing.add_fingerprint(table(spark, texts).fillna("", ["text"]), "text", "own").orderBy("doc_id").collect()
    hashes = [{v >> winnowing.POSITION_BITS for v in r["own"]} for r in rows]
    assert hashes[0] & hashes[1] and not hashes[2] and not hashes[3] and len(hashes[4]) == 1
    assert rows[0]["own"] == rows[5]["own"]


def test_buckets_are_even_for_uneven_ids(spark, monkeypatch):
    monkeypatch.setattr(winnowing, "BUCKET_DOCS", 10)
    ids = [None, -5, *range(500), 10**15]
    docs = spark.createDataFrame([(k, f"text {k} of many words") for k in ids], "doc_id long, text string")
    placed = docs.select("doc_id", winnowing.bucket_of(docs.select("doc_id")).alias("bucket")).orderBy("doc_id").toPandas()
    assert placed["bucket"].is_monotonic_increasing and placed["bucket"].value_counts().max() <= 20
    followed = winnowing.with_next(docs, new_run_dir(spark, "test-buckets")).orderBy("doc_id").collect()
    assert [r["next_text"] for r in followed] == [f"text {k} of many words" for k in ids[1:] + ids[:1]]


def test_edited_texts_take_their_end_from_the_next_document(spark):
    texts = ["abcdefgh", None, "x", "12345678 9", "🙂" * 9]
    compared = winnowing.compare_with_edits(table(spark, texts), new_run_dir(spark, "test-fingerprints"))
    for row in compared.collect():
        text, following = texts[row["doc_id"]] or "", texts[(row["doc_id"] + 1) % len(texts)] or ""
        edited = text[: len(text) - len(text) // 4] + following[: len(text) // 4]
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= row["near_next"] <= 1 and 0 <= row["near_edited"] <= 1


def test_texts_without_blanks_are_recognised(spark):
    rng = random.Random(4)
    texts = ["".join(chr(rng.randrange(0x4E00, 0x9FA0)) for _ in range(400)) for _ in range(3)]  # made-up Chinese
    docs = table(spark, [*texts, "ordinary words", "カタカナとไทย mixed"])
    for row in winnowing.compare_with_edits(docs, new_run_dir(spark, "test-unspaced")).where("doc_id < 3").collect():
        assert row["near_edited"] > 0.5 and row["near_next"] < 0.1


def test_large_batches_are_read_in_slices_of_bounded_size():
    texts = ["word " * 500] * 10_000 + [None, "", "long " * 2_000_000, "end"]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    parts = list(repeats.slices(batch))
    assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))
    sizes = [[len(t or "") for t in part["text"].to_pylist()] for part in parts]
    assert all(sum(size) <= repeats.SLICE_BYTES + 2500 or len([s for s in size if s > 2500]) == 1 for size in sizes)
    assert list(repeats.slices(batch.slice(0, 0))) == []
