"""Each document beside the one that follows it, with the fingerprints of both."""

from __future__ import annotations

from bisect import bisect_right

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedbackflow.llm.fingerprints import fingerprint, to_string

ROWS_AT_ONCE = 500
NO_ID = -(2**63)
RANGES_A_TASK = 8  # ranges are hashed to tasks, so several for each even out their loads


def with_next_text(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``next_text`` and the fingerprints of both, by ascending doc_id; the
    first follows the last. Each text's fingerprint is taken once.

    Rows without an id come first, rows of one id in any fixed order; null texts count as empty. An
    empty table gives an empty result.

    Ids are cut into ranges. The first document of each range is also sent to the range before it,
    so every text is shuffled once and no task holds more than its range.
    """
    documents = documents.select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("place"), "text")
    count = RANGES_A_TASK * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(documents.approxQuantile(
        "place", [k / count for k in range(1, count)], 0.2 / count)))
    ranges = F.udf(lambda i: bisect_right(bounds, i), "int")
    firsts = sorted((r["block"], r["first"]) for r in documents.select(
        ranges("place").alias("block"), "place").groupBy("block").agg(
        F.min("place").alias("first")).collect())
    # Where else a range's first document goes: to the range before, the first one to the last.
    also = {first: firsts[k - 1][0] for k, (_, first) in enumerate(firsts)}

    def deal(batches):
        press = zstandard.ZstdCompressor(level=1)
        schema = pa.schema([("block", pa.int32()), ("borrowed", pa.int32()), ("doc_id", pa.int64()),
                            ("packed", pa.binary())])
        for batch in batches:
            rows = []
            for id_, place, text in zip(*(batch.column(c).to_pylist() for c in (
                    "doc_id", "place", "text")), strict=True):
                sent = id_, press.compress((text or "").encode())
                rows.append((bisect_right(bounds, place), 0, *sent))
                if place in also:
                    rows.append((also[place], 1, *sent))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(schema.names, r, strict=True)) for r in rows], schema)

    def pair(batches):
        open_up, last, rows = zstandard.ZstdDecompressor(), None, []
        schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("fingerprint", pa.string()),
                            ("next_text", pa.string()), ("next_fingerprint", pa.string())])
        for batch in batches:
            for borrowed, id_, packed in zip(
                    batch.column("borrowed").to_pylist(), batch.column("doc_id").to_pylist(),
                    batch.column("packed"), strict=True):
                text = open_up.decompress(packed.as_py()).decode()
                own = to_string(fingerprint(text))
                if last:
                    rows.append(dict(zip(schema.names, (*last, text, own), strict=True)))
                last = None if borrowed else (id_, text, own)
                if len(rows) >= ROWS_AT_ONCE:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)

    dealt = documents.mapInArrow(
        deal, "block int, borrowed int, doc_id long, packed binary")
    return (dealt.repartition("block").sortWithinPartitions("block", "borrowed", "doc_id", "packed")
            .mapInArrow(pair, "doc_id long, text string, fingerprint string, next_text string, "
                              "next_fingerprint string"))
