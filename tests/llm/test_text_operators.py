"""Operators on texts against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import os
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedbackflow.llm import components, fingerprints
from feedbackflow.llm.decontamination import Items, contaminated
from feedbackflow.llm.near_duplicates import near_duplicate_groups
from feedbackflow.llm.next_documents import with_next_text
from feedbackflow.llm.packing import pack_documents
from feedbackflow.llm.repeats import remove_repeats
from feedbackflow.llm.sharding import interleave
from feedbackflow.llm.token_counts import PieceCounter, count_pieces
from feedbackflow.llm.tokens import token_ids
from feedbackflow.llm.toxicity import fit, toxicity
from feedbackflow.llm.words import word_hashes
from feedbackflow.session import pin

SCHEMA = "doc_id long, text string, id string, component string, packed int"


def _texts() -> dict[int, str | None]:
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgé", k=rng.randrange(2, 8))) for _ in range(400)]
    base = [rng.choices(words, k=60) for _ in range(6)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n\t", 3: "one", 4: "One", 5: "one two three"}
    for k in range(6, 60):
        own = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            own[rng.randrange(len(own))] = rng.choice(words)
        texts[k] = " ".join(own)
    texts[60], texts[61] = texts[10], " ".join(rng.choices(words, k=9000))
    return texts


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    # Columns whose names the operators use themselves.
    return spark.createDataFrame([(k, t, "x", "y", 1) for k, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text):
    words = (text or "").encode().lower().split()
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}


def test_word_hashes_follow_byte_words():
    rng, seen = random.Random(1), {}
    for _ in range(2000):
        text = bytes(rng.choice(b"abAB \t\n\x0b\x0c\r\x85\xa0\x1c") for _ in range(rng.randrange(12)))
        for word, value in zip(text.lower().split(), word_hashes(text), strict=True):
            assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)


def test_near_duplicates_match_brute_force(documents, texts, nothing):
    sets, component = {k: _shingles(t) for k, t in texts.items()}, {k: k for k in texts}
    for a, b in combinations(texts, 2):
        common, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if common and 100 * common >= 75 * union:
            low, high = sorted((component[a], component[b]))
            component = {k: low if c == high else c for k, c in component.items()}
    rows = near_duplicate_groups(documents).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == component
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) for r in rows)
    assert near_duplicate_groups(nothing).count() == 0


def _shuffled_bytes(spark):
    executors = spark.sparkContext._jsc.sc().statusStore().executorList(False)
    return sum(executors.apply(k).totalShuffleWrite() for k in range(executors.size()))


def test_near_duplicates_shuffle_little_for_texts_that_are_alone(spark):
    rows = 4000
    documents = spark.range(rows).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(1, 8), "
                                             "k -> hex(xxhash64(id, k)))) AS text")
    before = _shuffled_bytes(spark)
    assert near_duplicate_groups(documents).filter("kept").count() == rows
    # Of each text 40 buckets are shuffled twice, at most 25 bytes each time, and its signature once.
    assert _shuffled_bytes(spark) - before < rows * (2 * 40 * 25 + 600)


def test_components_of_finished_links_take_one_pass(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(components, "pin", lambda rows: stored.append(pin(rows)) or stored[-1])
    links = spark.createDataFrame([(5, 1), (1, 7), (9, 1), (4, 3), (3, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert found == {1: 1, 5: 1, 7: 1, 9: 1, 3: 3, 4: 3}
    assert len(stored) == 2


def test_repeats_match_a_window_by_window_scan(documents, texts, nothing):
    seen, expected = set(), {}
    for k, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            if window in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(window)
        expected[k] = bytes(b for b, g in zip(data, gone, strict=True) if not g)
    assert {r["doc_id"]: bytes(r["kept"]) for r in remove_repeats(documents).collect()} == expected
    assert remove_repeats(nothing).count() == 0
    whole = {k: b.decode("utf-8", "ignore") for k, b in expected.items()}
    assert {r["doc_id"]: r["kept"] for r in remove_repeats(documents, as_text=True).collect()} == whole


def test_contamination_survives_replaced_words(spark, nothing):
    item = "The quick brown fox, jumps over the lazy dog near the old river bank today"
    changed = item.upper().replace("FOX,", "cat").replace("RIVER", "stone")
    other = "nothing of that kind is written in here at all"
    rows = [(1, f"{other} {changed}! {other}"), (2, other), (3, None), (4, item), (5, ""), (6, "Yes.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "yes")],
                                      "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in contaminated(docs, benchmark).collect()}
    assert found == {(1, 7), (4, 7), (6, 10)}
    assert contaminated(nothing, benchmark).count() == 0
    assert contaminated(docs, benchmark.limit(0)).count() == 0


def test_contamination_by_parts_and_with_inserted_words(spark):
    words = [f"w{k}" for k in range(59)]
    short = [f"s{k}" for k in range(16)]
    texts = {1: words[:40], 2: ["x", *words[30:44], "y"], 3: [*short[:8], "new", *short[8:]],
             4: [*short[:7], *short[9:]], 5: words[:9], 6: [*short[:5], *"abcdefgh", *short[5:9]]}
    docs = spark.createDataFrame([(k, " ".join(x)) for k, x in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(short))],
                                      "item_id long, text string")
    found = {tuple(r)[:4] for r in contaminated(docs, benchmark).collect()}
    assert {(d, i, same) for d, i, _, same in found} == {(1, 1, 40), (2, 1, 14), (3, 2, 16), (4, 2, 14)}


def test_no_short_item_is_missed_for_replaced_words():
    for n in range(5, 15):
        words = [f"w{k}" for k in range(n)]
        items = Items([1], [" ".join(words).encode()])
        for replaced in combinations(range(n), n // 4):
            text = " ".join("x" if k in replaced else w for k, w in enumerate(words))
            assert items.overlaps(f"a b {text} c".encode()) == {0: (2, n - n // 4)}


def test_packing_keeps_every_token(documents, texts, nothing):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = pack_documents(documents, size=128).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for k, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted(pieces[k], key=lambda r: r["piece"])
        assert sum(r["length"] for r in own) == len(ids)
        assert all(r["length"] == 128 for r in own[1:])
        for r in own:
            part = np.array(ids[r["start"] : r["start"] + r["length"]], "<u4").tobytes()
            assert r["ids_crc32"] == zlib.crc32(part)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 128
    assert len(sequences) <= 1.03 * -(-sum(r["length"] for r in rows) // 128) + 1
    assert pack_documents(nothing).count() == 0


@pytest.mark.parametrize("text", ["", "\n", " a", "a ", "\n\nb", "a  b", "a \n b", "it's 'tis don't",
                                  "a\tb \tc", "a\x85b \x1cc", "é 2² ½x 一二",
                                  "a <|endoftext|> b\n<|endoftext|><|endoftext|>", "x" * 300 + " y"])
def test_cached_tokens_equal_the_tokenizers(text):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    found = np.frombuffer(token_ids(folder)(text), "<u4").tolist()
    assert found == tokenizer.encode(text, add_special_tokens=False).ids


def test_piece_counts_match_greedy_search(documents, texts, nothing):
    rng = random.Random(2)
    for _ in range(100):
        pieces = {bytes(rng.choices(b"abc", k=rng.randrange(1, 6))) for _ in range(8)} | {b"a", b"b", b"c"}
        counter = PieceCounter(sorted(pieces))
        for _ in range(20):
            word = rest = bytes(rng.choices(b"abc", k=rng.randrange(12)))
            count = 0
            while rest:
                rest = rest[max(k for k in range(1, len(rest) + 1) if rest[:k] in pieces) :]
                count += 1
            assert counter.count(word) == count
    assert PieceCounter([b"abc", b"d"]).count(b"abd") == 3  # no piece fits but the single bytes
    rows = {r["doc_id"]: r for r in count_pieces(documents).collect()}
    assert all(rows[k]["n_words"] == len((t or "").encode().split()) for k, t in texts.items())
    assert rows[0]["n_pieces"] == 0
    assert count_pieces(nothing).count() == 0


def test_fingerprints_estimate_and_merge(spark, texts):
    prints = {k: fingerprints.fingerprint(t) for k, t in texts.items()}
    for a, b in combinations(range(0, 61, 3), 2):
        x, y = _shingles(texts[a]), _shingles(texts[b])
        true = len(x & y) / len(x | y) if x | y else 1.0
        assert fingerprints.resemblance(prints[a], prints[b]) == pytest.approx(true)  # all hashes kept
        if x:
            assert fingerprints.containment(prints[a], prints[b]) == pytest.approx(len(x & y) / len(x))
    assert fingerprints.distinct_shingles(prints[61]) == pytest.approx(8996, rel=0.3)
    rows = [("a", fingerprints.to_string(prints[k])) for k in (10, 20, 61)] + [("b", None)]
    merged = fingerprints.merged_fingerprints(
        spark.createDataFrame(rows, "part string, fingerprint string"), "part").collect()
    whole = fingerprints.merge(fingerprints.merge(prints[10], prints[20]), prints[61])
    assert [tuple(r) for r in merged] == [("a", fingerprints.to_string(whole))]


def test_shards_are_even_and_keep_the_mixture(spark, nothing):
    sources = ["hot"] * 700 + [f"s{k % 9}" for k in range(400)] + [None] * 31
    rows = spark.createDataFrame(list(enumerate(sources)), "doc_id long, source string")
    found = interleave(rows, "doc_id", "source", shards=8).toPandas()
    sizes = found.groupby("shard").size()
    assert len(found) == len(sources) and sizes.max() - sizes.min() <= 1 and len(sizes) == 8
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in found.groupby("shard"))
    hot = found[found.source == "hot"].groupby("shard").size()
    # Each of the 11 sources can move a cut by one row.
    assert hot.max() - hot.min() <= 11
    again = interleave(rows.repartition(7), "doc_id", "source", shards=8, slices=3).toPandas()
    assert dict(zip(found.doc_id, found.shard)) == dict(zip(again.doc_id, again.shard))
    assert interleave(nothing, "doc_id", "text").count() == 0


def test_toxicity_on_held_out_misspellings(spark):
    # Invented insults; the held-out rows use endings that the training rows lack.
    rng = random.Random(3)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randrange(2, 8))) for _ in range(300)]

    def row(k, toxic, endings):
        own = rng.choices(words, k=rng.randrange(5, 200))
        if toxic:
            own[rng.randrange(len(own))] = rng.choice(["grobzik", "wuxfop"]) + rng.choice(endings)
        return k, " ".join(own), int(toxic)

    schema = "id long, text string, toxic int"
    train = spark.createDataFrame([row(k, k % 3 == 0, ["", "a", "en"]) for k in range(600)]
                                  + [(900, None, 0), (901, "x", None)], schema)
    test = spark.createDataFrame([row(k, k % 2 == 0, ["s", "ity", "um"]) for k in range(200)]
                                 + [(900, None, 0), (901, "", 0)], schema)
    model = fit(train.select("id", "text"), train.select("id", "toxic"))
    scored = test.withColumn("score", toxicity(model)).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))
    wrong = scored.filter(F.col("predicted") != F.col("toxic")).count()
    assert wrong <= 10
    assert scored.filter("id >= 900 AND score = 0").count() == 2


def test_toxicity_learns_from_long_texts_and_from_nothing(spark):
    # Invented insults in texts of 8,000 bytes and more.
    rng = random.Random(4)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randrange(2, 8))) for _ in range(300)]
    rows = []
    for k in range(300):
        own = rng.choices(words, k=2000)
        own[7] = "grobzik" if k % 5 == 0 else own[7]
        rows.append((k, " ".join(own), int(k % 5 == 0)))
    table = spark.createDataFrame(rows, "id long, text string, toxic int")
    documents, labels = table.select("id", "text"), table.select("id", "toxic")
    scores = documents.withColumn("score", toxicity(fit(documents, labels.filter("id < 200"))))
    found = {r["id"]: r["score"] >= 0.3 for r in scores.filter("id >= 200").collect()}
    assert sum(found[k] == (k % 5 == 0) for k in found) >= 95
    for model in (fit(documents, labels.limit(0)), fit(documents.limit(0), labels)):
        assert scores.select(toxicity(model).alias("none")).filter("none >= 0.3").count() == 0
    assert documents.limit(0).select(toxicity(model)).count() == 0


def test_next_documents_match_a_plain_loop(spark, nothing):
    rng = random.Random(8)
    rows = [(k, f"text {k}") for k in rng.sample(range(-500, 10**6), 300)]
    rows += [(None, "no id"), (7 * 10**6, None)]
    found = with_next_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    want = {i: (t or "", following or "")
            for (i, t), (_, following) in zip(order, order[1:] + order[:1], strict=True)}
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["text"], r["next_text"]) for r in found} == want
    prints = {r["text"]: r["fingerprint"] for r in found}
    assert all(r["next_fingerprint"] == prints[r["next_text"]] for r in found)
    assert with_next_text(nothing).count() == 0
