"""SQL forms (DuckDB dialect) stating what the batch jobs return.

Each constant is one query over views named after the tables (messages,
corpus, tweets, popular, event_counts). Tests run them on DuckDB and compare
the answers with the Spark jobs. Regular expressions spell out the ASCII blank
class of Java's \\s (space, tab, LF, VT, FF, CR), because RE2's \\s lacks VT.
"""

BLANK = r"[ \t\n\x0B\f\r]"
NON_BLANK = r"[^ \t\n\x0B\f\r]"
INTEGER = "('BIGINT', 'UBIGINT')"


def _clean(col: str) -> str:
    """The compat cleaning steps in order, as nested regexp_replace calls."""
    out = col
    steps = [
        (f"http{NON_BLANK}+", ""),
        ("&amp", "and"),
        ("&lt", "<"),
        ("&gt", ">"),
        ("' || chr(160) || '", " "),
        (r"[\r\n]+", " "),
        (r"@\w+", ""),
        (r"#\w+", ""),
        (f"{BLANK}+", " "),
    ]
    for pattern, repl in steps:
        out = f"regexp_replace({out}, '{pattern}', '{repl}', 'g')"
    return out


def _tokens(col: str) -> str:
    """Lower case, split at single blanks, trailing empty pieces dropped."""
    stripped = f"regexp_replace(lower({col}), '{BLANK}+$', '', 'g')"
    return (f"CASE WHEN {col} IS NULL THEN NULL WHEN {col} = '' THEN [''] "
            f"WHEN {stripped} = '' THEN []::VARCHAR[] "
            f"ELSE string_split_regex({stripped}, '{BLANK}') END")


# One row per distinct tracking record, parsed: topic, partition, offset, value, j (JSON or null).
_RECORDS = """
records AS (
  SELECT topic, partition, "offset", any_value(value) AS value
  FROM messages WHERE topic IN ('tracking-tweets', 'tracking-events')
  GROUP BY topic, partition, "offset"
),
parsed AS (
  SELECT topic, partition, "offset", value,
         CASE WHEN value IS NOT NULL AND octet_length(value) > 0 AND json_valid(decode(value))
              AND json_type(decode(value)::JSON) = 'OBJECT' THEN decode(value)::JSON END AS j
  FROM records
)"""

_TEXT_VIEWS = _RECORDS + """,
views AS (
  SELECT partition, "offset",
         CAST(json_extract(j, '$.tweet_id') AS BIGINT) AS tweet_id,
         CASE WHEN json_type(j, '$.tweet') = 'VARCHAR' THEN json_extract_string(j, '$.tweet') END AS tweet,
         CAST(json_extract(j, '$.timestamp') AS BIGINT) AS epoch
  FROM parsed
  WHERE topic = 'tracking-tweets' AND json_type(j, '$.tweet_id') IN {INTEGER}
    AND json_type(j, '$.timestamp') IN {INTEGER}
)""".replace("{INTEGER}", INTEGER)

_EVENTS = _RECORDS + """,
events AS (
  SELECT partition, "offset", json_extract_string(j, '$.event_type') AS event_type,
         CAST(json_extract(j, '$.timestamp') AS BIGINT) AS epoch
  FROM parsed
  WHERE topic = 'tracking-events' AND json_type(j, '$.event_type') = 'VARCHAR'
    AND json_type(j, '$.timestamp') IN {INTEGER}
)""".replace("{INTEGER}", INTEGER)


def _ts(epoch: str) -> str:
    return f"make_timestamp(({epoch}) * 1000000)"


def _floor(epoch: str, step: int) -> str:
    return f"({epoch} - ((({epoch}) % {step}) + {step}) % {step})"


DECODE_TEXT_VIEWS_SQL = "WITH" + _TEXT_VIEWS + f"""
SELECT partition, "offset", tweet_id, tweet, {_ts('epoch')} AS ts FROM views"""

DECODE_EVENTS_SQL = "WITH" + _EVENTS + f"""
SELECT partition, "offset", event_type, {_ts('epoch')} AS ts FROM events"""

_VALID = f"""coalesce(
  (topic = 'tracking-tweets' AND json_type(j, '$.tweet_id') IN {INTEGER} AND json_type(j, '$.timestamp') IN {INTEGER})
  OR (topic = 'tracking-events' AND json_type(j, '$.event_type') = 'VARCHAR' AND json_type(j, '$.timestamp') IN {INTEGER}),
  false)"""

QUARANTINE_KEYS_SQL = "WITH" + _RECORDS + f"""
SELECT topic, partition, "offset", value FROM parsed WHERE NOT {_VALID}"""

TOPIC_RECORD_AUDIT_SQL = "WITH" + _RECORDS + f""",
bad AS (
  SELECT topic, count(*) AS n_bad FROM parsed WHERE NOT {_VALID} GROUP BY topic
),
per_topic AS (
  SELECT topic, count(*) AS n_rows, count(DISTINCT (partition, "offset")) AS n_records FROM messages GROUP BY topic
)
SELECT p.topic, p.n_rows, p.n_records, p.n_rows - p.n_records AS n_copies, coalesce(b.n_bad, 0) AS n_bad
FROM per_topic p LEFT JOIN bad b USING (topic)"""

TEXT_WINDOW_COUNTS_SQL = "WITH" + _TEXT_VIEWS + f"""
SELECT {_ts(_floor('epoch', 60))} AS window_start, {_ts(_floor('epoch', 60) + ' + 60')} AS window_end,
       tweet_id, tweet, count(*) AS n
FROM views GROUP BY ALL"""

EVENT_WINDOW_COUNTS_SQL = "WITH" + _EVENTS + f"""
SELECT {_ts(_floor('epoch', 60))} AS window_start, {_ts(_floor('epoch', 60) + ' + 60')} AS window_end,
       event_type, count(*) AS n
FROM events GROUP BY ALL"""

EVENT_SLIDING_COUNTS_SQL = "WITH" + _EVENTS + f""",
placed AS (
  SELECT event_type, {_floor('epoch', 300)} - k * 300 AS s FROM events, (VALUES (0), (1)) AS o(k)
)
SELECT {_ts('s')} AS window_start, {_ts('s + 600')} AS window_end, event_type, count(*) AS n
FROM placed GROUP BY ALL"""

TEXT_SLIDING_COUNTS_SQL = "WITH" + _TEXT_VIEWS + f""",
placed AS (
  SELECT tweet_id, {_floor('epoch', 300)} - k * 300 AS s FROM views, (VALUES (0), (1)) AS o(k)
)
SELECT {_ts('s')} AS window_start, {_ts('s + 600')} AS window_end, tweet_id, count(*) AS n
FROM placed GROUP BY ALL"""

EVENT_TOTALS_SQL = "WITH" + _EVENTS + """
SELECT event_type, count(*) AS n FROM events GROUP BY event_type"""

TWEET_VIEW_TOTALS_SQL = "WITH" + _TEXT_VIEWS + """
SELECT tweet_id, count(*) AS views FROM views GROUP BY tweet_id"""

TOP_POPULAR_FROM_MESSAGES_SQL = "WITH" + _TEXT_VIEWS + """,
totals AS (SELECT tweet_id, count(*) AS views FROM views GROUP BY tweet_id)
SELECT CAST(row_number() OVER (ORDER BY views DESC, lower(author) ASC NULLS FIRST, tweet_id) AS INTEGER) AS position,
       tweet_id, views, author, profile_picture_url
FROM totals JOIN tweets USING (tweet_id)
ORDER BY views DESC, lower(author) ASC NULLS FIRST, tweet_id LIMIT 10"""

ORPHAN_VIEW_TOTALS_SQL = "WITH" + _TEXT_VIEWS + """,
totals AS (SELECT tweet_id, count(*) AS views FROM views GROUP BY tweet_id),
both_sides AS (
  SELECT coalesce(t.tweet_id, p.tweet_id) AS tweet_id, coalesce(t.views, 0) AS views, p.count AS stored_count
  FROM totals t FULL OUTER JOIN popular p ON t.tweet_id = p.tweet_id
)
SELECT * FROM both_sides WHERE tweet_id NOT IN (SELECT tweet_id FROM tweets)"""

ATTACH_TWEET_TEXT_SQL = "WITH" + _TEXT_VIEWS + f"""
SELECT v.partition, v."offset", v.tweet_id, {_ts('v.epoch')} AS ts, d.tweet AS dim_tweet, d.author
FROM views v LEFT JOIN tweets d ON d.tweet_id = v.tweet_id"""

UPSERT_POPULAR_ACCUMULATE_SQL = "WITH" + _TEXT_VIEWS + """,
totals AS (SELECT tweet_id, count(*) AS views FROM views GROUP BY tweet_id)
SELECT coalesce(p.tweet_id, t.tweet_id) AS tweet_id, p.sentiment,
       coalesce(p.count, 0) + coalesce(t.views, 0) AS count
FROM popular p FULL OUTER JOIN totals t ON p.tweet_id = t.tweet_id"""

MERGE_POPULAR_REPLACE_SQL = "WITH" + _TEXT_VIEWS + """,
totals AS (SELECT tweet_id, count(*) AS views FROM views GROUP BY tweet_id)
SELECT coalesce(p.tweet_id, t.tweet_id) AS tweet_id, p.sentiment,
       CASE WHEN t.tweet_id IS NOT NULL THEN t.views ELSE p.count END AS count
FROM popular p FULL OUTER JOIN totals t ON p.tweet_id = t.tweet_id"""

UPSERT_EVENT_COUNTS_ACCUMULATE_SQL = "WITH" + _EVENTS + """,
totals AS (SELECT event_type, count(*) AS n FROM events GROUP BY event_type)
SELECT coalesce(s.event_type, t.event_type) AS event_type, coalesce(s.count, 0) + coalesce(t.n, 0) AS count
FROM event_counts s FULL OUTER JOIN totals t ON s.event_type = t.event_type"""

ALL_TWEETS_SQL = "SELECT tweet_id, tweet, author FROM tweets ORDER BY tweet_id"

TOP_POPULAR_TWEETS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY p.count DESC NULLS LAST, lower(t.author) ASC NULLS FIRST, p.tweet_id)
            AS INTEGER) AS position,
       p.tweet_id, p.sentiment, p.count, t.author, t.profile_picture_url
FROM popular p JOIN tweets t USING (tweet_id)
ORDER BY p.count DESC NULLS LAST, lower(t.author) ASC NULLS FIRST, p.tweet_id LIMIT 10"""

EVENTS_RANKED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC NULLS LAST, event_type) AS INTEGER) AS position, event_type, count
FROM event_counts"""

EVENT_SERIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC NULLS LAST, event_type) AS INTEGER) AS position,
       upper(substring(event_type, 1, 1)) || substring(event_type, 2) AS name, count
FROM event_counts"""

CAPITALIZE_EVENT_TYPES_SQL = """
SELECT event_type, upper(substring(event_type, 1, 1)) || substring(event_type, 2) AS display FROM event_counts"""

SENTIMENT_LABELS_SQL = """
SELECT tweet_id, CASE WHEN sentiment THEN 'positive' ELSE 'negative' END AS label FROM popular"""

CLEAN_TWEET_TEXTS_SQL = f"SELECT tweet_id, {_clean('tweet')} AS clean FROM tweets"

TOKENIZE_TWEET_TEXTS_SQL = f"""
SELECT tweet_id, {_tokens('clean')} AS tokens
FROM (SELECT tweet_id, {_clean('tweet')} AS clean FROM tweets WHERE tweet IS NOT NULL)"""

TWEET_TOKEN_COUNTS_SQL = f"""
SELECT tweet_id, CAST(len({_tokens('clean')}) AS INTEGER) AS n_tokens, CAST(length(clean) AS INTEGER) AS n_chars
FROM (SELECT tweet_id, {_clean('tweet')} AS clean FROM tweets WHERE tweet IS NOT NULL)"""

_KEPT = """
SELECT * FROM corpus
WHERE polarity IN (0, 4) AND id IS NOT NULL AND date IS NOT NULL AND query IS NOT NULL
  AND author IS NOT NULL AND tweet IS NOT NULL"""

CORPUS_FILTERED_SQL = f"""
SELECT polarity, id, date, query, author, {_clean('tweet')} AS tweet FROM ({_KEPT})"""

CORPUS_SIZE_AUDIT_SQL = f"""
SELECT (SELECT count(*) FROM corpus) AS n_read, count(*) AS n_kept,
       count(*) FILTER (WHERE polarity = 0) AS n_negative, count(*) FILTER (WHERE polarity = 4) AS n_positive
FROM ({_KEPT})"""

LABEL_INDEX_SQL = """
SELECT polarity, CASE WHEN polarity = 0 THEN 0.0 WHEN polarity = 4 THEN 1.0 END::DOUBLE AS label, count(*) AS n
FROM corpus GROUP BY polarity"""

_DOCS = f"""
docs AS (
  SELECT row_number() OVER () AS doc, {_tokens('clean')} AS tokens, polarity
  FROM (SELECT polarity, {_clean('tweet')} AS clean FROM ({_KEPT}))
),
term_stats AS (
  SELECT term, sum(tf) AS term_count, count(*) AS doc_count
  FROM (SELECT doc, term, count(*) AS tf FROM (SELECT doc, unnest(tokens) AS term FROM docs) GROUP BY doc, term)
  GROUP BY term
),
vocab AS (
  SELECT term, term_count, doc_count,
         CAST(row_number() OVER (ORDER BY term_count DESC, term) AS INTEGER) AS position
  FROM term_stats ORDER BY term_count DESC, term LIMIT 32768
)"""

VOCABULARY_TOP_TERMS_SQL = "WITH" + _DOCS + """
SELECT term, term_count, doc_count, position FROM vocab"""

IDF_WEIGHTS_SQL = "WITH" + _DOCS + """
SELECT term, doc_count AS df,
       CASE WHEN doc_count >= 5 THEN ln(((SELECT count(*) FROM docs) + 1.0) / (doc_count + 1.0)) ELSE 0.0 END AS idf
FROM vocab"""

_TWEET_TF = f""",
tweet_tokens AS (
  SELECT tweet_id, unnest({_tokens('clean')}) AS term
  FROM (SELECT tweet_id, {_clean('tweet')} AS clean FROM tweets WHERE tweet IS NOT NULL)
),
tf AS (
  SELECT tweet_id, term, count(*) AS tf FROM tweet_tokens WHERE term IN (SELECT term FROM vocab)
  GROUP BY tweet_id, term
)"""

TERM_FREQUENCIES_SQL = "WITH" + _DOCS + _TWEET_TF + """
SELECT tweet_id, term, tf FROM tf"""

TFIDF_WEIGHTS_SQL = "WITH" + _DOCS + _TWEET_TF + """,
idf AS (
  SELECT term, CASE WHEN doc_count >= 5 THEN ln(((SELECT count(*) FROM docs) + 1.0) / (doc_count + 1.0))
                    ELSE 0.0 END AS idf FROM vocab
)
SELECT tweet_id, term, tf * idf AS weight FROM tf JOIN idf USING (term)"""

BINARY_METRICS_FIXED_SCORES_SQL = "WITH" + _DOCS + """,
scored AS (
  SELECT CASE WHEN polarity = 4 THEN 1.0 ELSE 0.0 END AS label, (len(tokens) % 10) / 10.0 AS score
  FROM docs
),
pred AS (SELECT label, score, CASE WHEN score >= 0.5 THEN 1.0 ELSE 0.0 END AS prediction FROM scored),
ranked AS (SELECT label, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2.0 AS r FROM pred),
auc AS (
  SELECT (sum(r) FILTER (WHERE label = 1.0) - count(*) FILTER (WHERE label = 1.0) * (count(*) FILTER (WHERE label = 1.0) + 1) / 2.0)
         / (count(*) FILTER (WHERE label = 1.0) * count(*) FILTER (WHERE label = 0.0)) AS auc
  FROM ranked
),
per_class AS (
  SELECT c.label, count(*) FILTER (WHERE p.label = c.label) AS support,
         count(*) FILTER (WHERE p.label = c.label AND p.prediction = c.label) AS tp,
         count(*) FILTER (WHERE p.prediction = c.label) AS predicted
  FROM pred p, (SELECT DISTINCT label FROM pred) c GROUP BY c.label
)
SELECT (SELECT count(*) FROM pred) AS n, (SELECT auc FROM auc) AS auc,
       sum(tp) / sum(support) AS accuracy,
       sum(support * CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END) / sum(support) AS weighted_precision,
       sum(tp) / sum(support) AS weighted_recall
FROM per_class"""

AUTHOR_VIEW_TOTALS_SQL = "WITH" + _TEXT_VIEWS + """,
totals AS (SELECT tweet_id, count(*) AS views FROM views GROUP BY tweet_id)
SELECT d.author, count(*) AS n_texts, count(t.views) AS n_viewed, coalesce(sum(t.views), 0)::BIGINT AS views
FROM tweets d LEFT JOIN totals t USING (tweet_id) GROUP BY d.author"""

TEXT_INTERACTIONS_SQL = "WITH" + _TEXT_VIEWS + _EVENTS.removeprefix(_RECORDS) + """,
arrivals AS (
  SELECT topic, partition, "offset", any_value("timestamp") AS arrival FROM messages GROUP BY topic, partition, "offset"
),
seen AS (
  SELECT tweet_id, epoch, arrival FROM views JOIN arrivals USING (partition, "offset") WHERE topic = 'tracking-tweets'
),
sent AS (
  SELECT partition, "offset", event_type, epoch, arrival
  FROM events JOIN arrivals USING (partition, "offset") WHERE topic = 'tracking-events'
),
owned AS (
  SELECT e.event_type, first(s.tweet_id ORDER BY s.arrival DESC, s.tweet_id) AS tweet_id
  FROM sent e LEFT JOIN seen s ON s.epoch = e.epoch AND s.arrival <= e.arrival
  GROUP BY e.partition, e."offset", e.event_type
)
SELECT tweet_id, event_type, count(*) AS n FROM owned GROUP BY tweet_id, event_type"""

# Name of each job -> the SQL form stating its result.
SQL_FORMS = {
    "decode_text_views": DECODE_TEXT_VIEWS_SQL,
    "decode_events": DECODE_EVENTS_SQL,
    "topic_record_audit": TOPIC_RECORD_AUDIT_SQL,
    "text_window_counts": TEXT_WINDOW_COUNTS_SQL,
    "event_window_counts": EVENT_WINDOW_COUNTS_SQL,
    "event_sliding_counts": EVENT_SLIDING_COUNTS_SQL,
    "text_sliding_counts": TEXT_SLIDING_COUNTS_SQL,
    "event_totals": EVENT_TOTALS_SQL,
    "tweet_view_totals": TWEET_VIEW_TOTALS_SQL,
    "top_popular_from_messages": TOP_POPULAR_FROM_MESSAGES_SQL,
    "orphan_view_totals": ORPHAN_VIEW_TOTALS_SQL,
    "attach_tweet_text": ATTACH_TWEET_TEXT_SQL,
    "upsert_popular_accumulate": UPSERT_POPULAR_ACCUMULATE_SQL,
    "merge_popular_replace": MERGE_POPULAR_REPLACE_SQL,
    "upsert_event_counts_accumulate": UPSERT_EVENT_COUNTS_ACCUMULATE_SQL,
    "all_tweets": ALL_TWEETS_SQL,
    "top_popular_tweets": TOP_POPULAR_TWEETS_SQL,
    "events_ranked": EVENTS_RANKED_SQL,
    "event_series": EVENT_SERIES_SQL,
    "capitalize_event_types": CAPITALIZE_EVENT_TYPES_SQL,
    "sentiment_labels": SENTIMENT_LABELS_SQL,
    "clean_tweet_texts": CLEAN_TWEET_TEXTS_SQL,
    "tokenize_tweet_texts": TOKENIZE_TWEET_TEXTS_SQL,
    "tweet_token_counts": TWEET_TOKEN_COUNTS_SQL,
    "corpus_filtered": CORPUS_FILTERED_SQL,
    "corpus_size_audit": CORPUS_SIZE_AUDIT_SQL,
    "label_index": LABEL_INDEX_SQL,
    "vocabulary_top_terms": VOCABULARY_TOP_TERMS_SQL,
    "idf_weights": IDF_WEIGHTS_SQL,
    "term_frequencies": TERM_FREQUENCIES_SQL,
    "tfidf_weights": TFIDF_WEIGHTS_SQL,
    "binary_metrics_fixed_scores": BINARY_METRICS_FIXED_SCORES_SQL,
    "author_view_totals": AUTHOR_VIEW_TOTALS_SQL,
}
