"""Each operator on small tables with odd rows, against brute force, exact round trips or held-out rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import gzip
import io
import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from campusflow.llm import (
    arc_to_warc,
    decontamination,
    labelled,
    language_model,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    sharding,
    token_counts,
    toxicity,
)
from campusflow.llm.base import scratch, with_prefix_sums
from tests.conftest import data_dir

#: ``size``, ``shard`` and ``before`` clash with names that operators add.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string, before string"


def documents(spark, texts, source=lambda i: f"s{i % 3}"):
    rows = [(i, t, "en", source(i), len(t or ""), "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def sentence(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Null and blank texts, repeated rows, a long text, a null source, null IDs."""
    rng = random.Random(1)
    docs = documents(spark, [None, "", " \n ", "one", sentence(rng, 20_000), *(sentence(rng, 50) for _ in range(30))])
    nulls = spark.createDataFrame([(None, "no id", None, None, None, None, None, None)] * 2, SCHEMA)
    return docs.unionAll(docs.filter("doc_id in (3, 7)")).unionAll(nulls)


@pytest.fixture(scope="module")
def empty(odd):
    return odd.filter("false")


def test_prefix_sums_by_group(spark):
    rows = spark.createDataFrame([("ab"[i % 2], i, i * i) for i in range(200)], "g string, k int, v int")
    got = {(r.g, r.k): (r.before, r.row) for r in with_prefix_sums(rows, ["k"], "v", "g").collect()}
    assert got == {("ab"[i % 2], i): (sum(j * j for j in range(i % 2, i, 2)), i // 2) for i in range(200)}


def test_shards_are_contiguous_gapless_and_near_equal(spark, odd, empty):
    rng = random.Random(2)
    rows = sharding.shard_layout(documents(spark, [sentence(rng, rng.randrange(80)) for _ in range(2000)]), 7).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 2 * rows["size"].max()
    assert rows.sort_values("doc_id").shard.is_monotonic_increasing
    rows = sharding.shard_layout(odd).toPandas()
    assert len(rows) == odd.count()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in rows.groupby("shard"))
    assert sharding.shard_documents(odd).count() == odd.count()
    assert sharding.shard_layout(empty).count() == 0 == sharding.shard_documents(empty).count()


def test_mix_meets_its_targets(spark, odd, empty):
    rng = random.Random(3)
    docs = documents(spark, [sentence(rng, rng.randrange(1, 90)) for _ in range(900)], lambda i: ["a", "b", "c", None][min(i % 9, 3)])
    rows = mixing.mix_layout(docs).toPandas()
    assert (rows.taken <= 3 * rows["size"]).all()
    by_source = rows.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("size", "sum"))
    assert (abs(by_source.taken - by_source.target) <= 5).all()
    assert abs(by_source.target.sum() - by_source["size"].sum()) < 1e-6
    assert (by_source.target <= 3 * by_source["size"] + 1e-9).all()
    mixed = mixing.mix_documents(docs)
    words = mixed.select(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert words == rows.taken.sum() and mixed.columns == docs.columns
    assert mixing.mix_layout(odd).count() == odd.count()
    assert mixing.mix_layout(empty).count() == 0 == mixing.mix_documents(empty).count()


def test_mix_takes_its_target_from_every_small_source(spark):
    rng = random.Random(14)
    docs = documents(spark, [sentence(rng, 40) for _ in range(300)], lambda i: f"site{i}" if i < 200 else "large")
    rows = mixing.mix_layout(docs, slots=100).toPandas()
    by_source = rows.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"))
    assert len(by_source) == 201 and (by_source.taken > 0).all() and (abs(by_source.taken - by_source.target) <= 0.5).all()
    assert rows.first_slot[rows.taken > 0].between(0, 99).all() and rows.first_slot[rows.taken == 0].isna().all()


def test_mix_reads_each_row_by_itself(spark):
    """IDs that are null or shared, repeated rows and equal lengths don't mix up texts."""
    rows = [(None, f"a{i} b{i} c{i}", "x") for i in range(4)] + [(7, "d e f", "x"), (7, "g h i", "y"), (7, "g h i", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = sum(r.taken for r in mixing.mix_layout(docs).collect())
    mixed = [r.text for r in mixing.mix_documents(docs).collect()]
    assert sum(len(t.split()) for t in mixed) == taken == 21
    assert all(any(t and whole.startswith(t) for _, whole, _ in rows) for t in mixed)


@pytest.mark.parametrize("slots", [None, 200])
def test_every_stretch_of_a_mix_holds_all_sources(spark, odd, monkeypatch, slots):
    rng = random.Random(16)
    docs = documents(spark, [sentence(rng, rng.randrange(5, 40)) for _ in range(3000)], lambda i: "aaabbc"[i % 6])
    docs = docs.unionAll(docs.filter("source = 'c'"))  # read twice
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 300)
    rows = mixing.in_mixed_order(docs, slots).orderBy("slot").toPandas()
    assert len(rows) == docs.count()
    shares = rows.text.str.split().str.len().groupby([rows.index // 500, rows.source]).sum().unstack()
    shares = shares.div(shares.sum(1), axis=0)
    assert (abs(shares - shares.mean()) < 0.06).all(axis=None)
    twice = rows[rows.source == "c"].groupby("doc_id").slot.agg(["min", "max"])
    assert (twice["max"] - twice["min"] > rows.slot.max() / 4).mean() > 0.95
    assert Counter(mixing.in_mixed_order(odd).drop("slot").collect()) == Counter(odd.collect())
    assert mixing.in_mixed_order(odd.filter("false")).count() == 0


def test_mix_is_even_all_along(spark):
    targets = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 5.0)], "source string, target double")
    slots = [r.source for r in mixing.schedule(targets, 800).orderBy("slot").collect()]
    for start in range(0, 800, 80):
        counts = Counter(slots[start : start + 80])
        assert abs(counts["a"] - 10) <= 2 and abs(counts["b"] - 20) <= 2 and abs(counts["c"] - 50) <= 2


@pytest.mark.parametrize("broadcast", [True, False])
@pytest.mark.parametrize("lengths", [[30, 10, 12], [1], [4, 25], [9, 3, 2, 15]])
def test_contamination_equals_brute_force(spark, odd, empty, monkeypatch, lengths, broadcast):
    if not broadcast:
        monkeypatch.setattr(decontamination, "BROADCAST_BYTES", -1)
    rng = random.Random(sum(lengths))
    items = [sentence(rng, n, 60).split() for n in lengths]
    texts = []
    for i in range(120):
        words = sentence(rng, rng.randrange(0, 60), 60).split()
        item, at = rng.choice(items), rng.randrange(len(words) + 1)
        texts.append(", ".join(words[:at] + item[rng.randrange(3) if len(item) > 12 else 0 :] + words[at:]).upper())
    benchmark = spark.createDataFrame([*((i, "  " + "-".join(w)) for i, w in enumerate(items)), (99, None), (98, "?!")], "item_id int, text string")
    got = {r.doc_id: r for r in decontamination.contamination(documents(spark, texts), benchmark).collect()}
    for i, text in enumerate(texts):
        words, hit, found = text.lower().split(", "), set(), set()
        for number, item in enumerate(items):
            n = min(10, len(item))
            windows = {tuple(item[k : k + n]) for k in range(len(item) - n + 1)}
            for k in range(len(words) - n + 1):
                if tuple(words[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    found.add(number)
        assert (got[i].n_words, got[i].n_hit, got[i].n_items) == (len(words), len(hit), len(found)), text
    assert decontamination.contamination(odd, benchmark).count() == odd.count()
    assert decontamination.contamination(empty, benchmark).count() == 0
    assert decontamination.contamination(odd, benchmark.filter("false")).filter("contaminated").count() == 0


def test_only_the_contaminated_row_of_an_id_goes(spark):
    passage = " ".join(f"p{i}" for i in range(12))
    rows = [(1, passage), (1, "clean"), (None, passage), (None, "clean"), (None, None), (2, f"x {passage} y"), (2, f"x {passage} y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([("a", passage)], "item_id string, text string")
    kept = decontamination.remove_contaminated(docs, items).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, "clean"), (None, "clean"), (None, None)])
    assert sorted(r.n_hit for r in decontamination.contamination(docs, items).collect()) == [0, 0, 0, 12, 12, 12, 12]


def test_dart_signatures_estimate_weighted_similarity():
    hashes = near_duplicates._Hashes()
    rng = random.Random(5)
    base = sentence(rng, 300, 10**6).split()
    other = [w if i % 40 else "new" for i, w in enumerate(base)]
    sets = [near_duplicates.shingles(" ".join(w).encode(), hashes) for w in (base * 2, other * 2, other)]
    signed = near_duplicates.signatures(sets, 3000)
    for a, b in ((0, 1), (0, 2), (1, 2)):
        x, y = (Counter(dict(zip(s[0].tolist(), s[1].tolist()))) for s in (sets[a], sets[b]))
        true = sum((x & y).values()) / sum((x | y).values())
        assert abs((signed[a] == signed[b]).mean() - true) < 0.04


def test_near_copies_share_a_class(spark, odd, empty):
    rng = random.Random(6)
    base = sentence(rng, 200, 10**6).split()
    copies = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 200, 5)]  # all alike, none equal
    texts = [" ".join(base), *copies, copies[0], *(sentence(rng, 100, 10**6) for _ in range(20)), None, ""]
    rows = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()}
    assert {rows[i].class_id for i in range(42)} == {0} and rows[0].copies == 42
    assert all(rows[i].class_id == i for i in range(42, 62))
    assert rows[63].class_id == 62
    assert near_duplicates.near_duplicate_classes(odd).count() == odd.count()
    assert near_duplicates.near_duplicate_classes(empty).count() == 0
    kept = near_duplicates.keep_one_each(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == [0, *range(42, 63)]


def test_one_row_of_each_class_is_kept(spark):
    """Repeated rows, an ID with two texts, and null IDs."""
    rows = [(1, "a b c"), (1, "a b c"), (2, "d e f"), (3, "d e f"), (3, "only here"), (None, "a b c"), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = Counter((r.doc_id, r.text) for r in near_duplicates.keep_one_each(docs).collect())
    assert kept == Counter([(1, "a b c"), (2, "d e f"), (3, "only here"), (None, "no id")])


def test_no_link_is_lost_in_a_crowded_band(spark, monkeypatch):
    """The comparison between classes alone finds all links, over many blocks."""
    rng = random.Random(12)
    base = [sentence(rng, 120, 10**6).split() for _ in range(2)]
    texts = set()
    for i in range(90):
        words = list(base[i % 2])
        for at in rng.sample(range(120), rng.randrange(1, 9)):
            words[at] = f"x{i}"
        texts.add(" ".join(words))
    texts = sorted(texts)
    sets = [near_duplicates.shingles(t.encode(), near_duplicates._Hashes()) for t in texts]
    expected = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if near_duplicates.similarity(sets[i], sets[j]) >= near_duplicates.SIMILAR:
                low, high = sorted((expected[i], expected[j]))
                expected = [low if c == high else c for c in expected]
    assert 4 < len(set(expected)) < len(texts) - 4
    found = near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(expected))
    monkeypatch.setattr(near_duplicates, "NEIGHBOURS", 0)
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 7)
    monkeypatch.setattr(near_duplicates, "_candidates", lambda crowds: crowds.selectExpr("text_id a", "first b").filter("false"))
    found = near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(expected))


def test_texts_alike_in_the_low_bytes_of_a_band_are_compared_in_a_later_one(spark, monkeypatch):
    rng, hashes, lost = random.Random(13), near_duplicates._Hashes(), []
    while not lost:
        texts = []
        for i in range(200):
            words = sentence(rng, 200, 10**6).split()
            texts += [" ".join(words), " ".join(w if n % 50 != 25 else f"x{i}" for n, w in enumerate(words))]
        signed = near_duplicates.signatures([near_duplicates.shingles(t.encode(), hashes) for t in texts])
        signed = signed.reshape(200, 2, near_duplicates.BANDS, near_duplicates.BAND_ROWS)
        shared = (signed[:, 0] == signed[:, 1]).all(2)
        seeming = (signed[:, 0].astype(np.uint8) == signed[:, 1].astype(np.uint8)).all(2)
        lost = [texts[2 * i : 2 * i + 2] for i in np.flatnonzero(shared.any(1) & (seeming.argmax(1) < shared.argmax(1)))]
    monkeypatch.setattr(near_duplicates, "NEIGHBOURS", 0)
    monkeypatch.setattr(near_duplicates, "_candidates", lambda crowds: crowds.selectExpr("text_id a", "first b").filter("false"))
    found = near_duplicates.near_duplicate_classes(documents(spark, lost[0])).collect()
    assert [r.class_id for r in found] == [0, 0]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    roots = {r.node: r.root for r in near_duplicates.components(links).collect()}
    assert {roots[i] for i in range(1, 61)} == {0} and roots[101] == 100


def test_language_model_beats_word_counts_and_adds_up(spark, odd, empty):
    rng = random.Random(7)
    texts = [" ".join(f"{'ab'[i % 2]}{rng.randrange(50)}" for _ in range(40)) for i in range(300)]
    rows = language_model.score_texts(documents(spark, texts)).toPandas()
    held = rows[rows.held_out]
    assert len(held) and held.score.sum() > held.base_score.sum()
    counts = Counter(w for i, t in enumerate(texts) if crc32(str(i).encode()) % 10 for w in [*t.split(), "\n"])
    total, types = sum(counts.values()), len(counts)
    for row in rows.itertuples():
        expected = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (types + 1))) for w in [*texts[row.doc_id].split(), "\n"])
        assert row.base_score == pytest.approx(expected) and row.train_tokens == total and row.n_tokens == 41
    assert language_model.score_texts(odd).count() == odd.count()
    assert language_model.score_texts(empty).count() == 0


def test_forward_recursion_equals_the_sum_over_all_paths():
    rng = np.random.default_rng(8)
    k, c = language_model.STATES, language_model.CLASSES
    share = lambda *shape: rng.dirichlet(np.ones(shape[-1]), shape[:-1])
    model = language_model.HiddenMarkovModel(share(1, k)[0], share(k, k), share(k, c))
    seen = np.array([5, 9, 2, 7])
    paths = [(a, b, d) for a in range(k) for b in range(k) for d in range(k)]
    e = model.emit
    total = sum(model.start[a] * e[a, 5] * model.move[a, b] * e[b, 9] * model.move[b, d] * e[d, 2] for a, b, d in paths)
    found = model.log10_likelihood(seen, np.array([3, 1]))
    assert found == pytest.approx([math.log10(total), math.log10(model.start @ e[:, 7])])


def test_counts_of_a_long_text_do_not_depend_on_its_pieces(monkeypatch):
    rng = np.random.default_rng(9)
    k, c = language_model.STATES, language_model.CLASSES
    move = language_model._normalise(rng.random((k, k)) + 6 * np.eye(k), 0)
    emit = rng.dirichlet(np.full(c, 0.02), k) + 1e-7
    model = language_model.HiddenMarkovModel(np.full(k, 1 / k), move, language_model._normalise(emit, 0))
    lengths = np.array([3, 2500, 1, 700, 1025])
    seen = rng.choice(c, size=lengths.sum(), p=model.emit.mean(0))
    pieces = model.expected_counts(seen, lengths)
    monkeypatch.setattr(language_model, "PIECE", 10_000)
    whole = model.expected_counts(seen, lengths)
    assert np.abs(pieces - whole)[:-2].max() < 0.01 and pieces[-1] == whole[-1] == lengths.sum()
    assert pieces[-2] == pytest.approx(whole[-2], rel=1e-4)
    assert whole[-2] == pytest.approx(model.log10_likelihood(seen, lengths).sum(), rel=1e-5)
    assert whole[:k].sum() == pytest.approx(5, rel=1e-4) and whole[k : k + k * k].sum() == pytest.approx(lengths.sum() - 5, rel=1e-4)


def test_counts_equal_the_sum_over_all_paths():
    rng = np.random.default_rng(10)
    k, c = language_model.STATES, language_model.CLASSES
    share = lambda *shape: rng.dirichlet(np.ones(shape[-1]), shape[:-1])
    model = language_model.HiddenMarkovModel(share(1, k)[0], share(k, k), share(k, c))
    e, expected = model.emit, np.zeros((k, k))
    for a in range(k):
        for b in range(k):
            expected[a, b] = model.start[a] * e[a, 5] * model.move[a, b] * e[b, 9]
    expected /= expected.sum()
    counts = model.expected_counts(np.array([5, 9]), np.array([2]))
    assert counts[k : k + k * k] == pytest.approx(expected.ravel(), rel=1e-4)
    assert counts[:k] == pytest.approx(expected.sum(1), rel=1e-4)
    assert counts[k + k * k : -2].reshape(k, c)[:, 9] == pytest.approx(expected.sum(0), rel=1e-4)


def test_a_sorted_corpus_is_learnt_as_well_as_a_shuffled_one(spark):
    rng = random.Random(15)
    kinds = [[f"{kind}{i}" for i in range(60)] for kind in "abcdef"]
    texts = [" ".join(rng.choices(kinds[i * 6 // 1200], k=50)) for i in range(1200)]
    fit = {}
    for order in ("sorted", "shuffled"):
        docs = documents(spark, texts)  # each partition gives a block of its own
        docs = docs.repartitionByRange(12, "doc_id") if order == "sorted" else docs.repartition(12)
        fit[order] = language_model.score_texts(docs).filter("held_out").agg(F.sum("score") / F.sum("n_tokens")).first()[0]
    assert fit["sorted"] == pytest.approx(fit["shuffled"], abs=0.03)


def arc(version: int, records: list[tuple[str, bytes]]) -> bytes:
    more = {1: "", 2: "Result-code Checksum Location Offset Filename "}[version]
    block = f"{version} 0 Test\nURL IP-address Archive-date Content-type {more}Archive-length\n".encode()
    parts = [f"filedesc://t.arc 0.0.0.0 20010203040506 text/plain {len(block)}\n".encode(), block]
    for url, content in records:
        values = "" if version == 1 else "200 - - 0 - "
        parts += [b"\n", f"{url} 192.0.2.7 20010203040506 text/html {values}{len(content)}\n".encode(), content]
    return b"".join(parts)


def test_archives_survive_the_round_trip(spark):
    head = lambda n: f"HTTP/1.1 200 OK\r\nX-Page-Id: {n}\r\n\r\n".encode()
    bodies = [b"same", b"", "a\r\n\r\nb é\n".encode(), b"same", b"", b"last"]
    first = arc(1, [("http://a.example/a b", head(1) + bodies[0]), ("http://b.example", head(2) + bodies[1]), ("http://c.example", head(3) + bodies[2])])
    second = arc(2, [(f"http://{i}.example", head(i) + bodies[i - 1]) for i in (4, 5, 6)] + [("dns:x", b"no http")])
    files = spark.createDataFrame([(bytearray(x),) for x in (first, second, arc(2, []))], "content binary")
    rows = {r.capture: r for r in arc_to_warc.convert_and_index(files).collect()}
    assert {n: (r.record_type, r.refers_to, r.payload_bytes) for n, r in rows.items()} == {
        1: ("response", None, 4), 2: ("response", None, 0), 3: ("response", None, 10),
        4: ("revisit", 1, 4), 5: ("revisit", 2, 0), 6: ("response", None, 4), None: ("response", None, 7),
    }
    assert rows[1].url == "http://a.example/a b" and rows[1].date == "2001-02-03T04:05:06Z"
    folder = f"{scratch(spark, 'tests')}/warc"
    arc_to_warc.convert(files, folder)
    written = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).collect()
    blocks = [arc_to_warc.parse_record(r)[1] for f in written for _, _, r in arc_to_warc.members(io.BytesIO(f.content))]
    assert head(3) + bodies[2] in blocks and head(4) in blocks


def test_archive_records_are_found_by_offset(spark):
    rng = random.Random(5)
    page = lambda i: b"HTTP/1.1 200 OK\r\nX-Page-Id: %d\r\n\r\n" % i + rng.randbytes(rng.choice((0, 9, 5_000, 200_000)))
    captures = [(f"http://{i}.example", page(i)) for i in range(60)]
    captures += [("http://same.example", b"HTTP/1.1 200 OK\r\n\r\nsame")] * 3  # alike in everything
    files = spark.createDataFrame([(bytearray(arc(1, captures)),)], "content binary")
    folder = f"{scratch(spark, 'tests')}/warc"
    arc_to_warc.convert(files, folder, file_bytes=1_000_000)
    rows = arc_to_warc.read_index(spark, folder).collect()
    assert len({r.record_id for r in rows}) == len(rows) == 63
    sizes = {r.file: 0 for r in rows}
    for r in rows:
        sizes[r.file] += r.length
        with open(f"{folder.removeprefix('file:')}/{r.file}", "rb") as f:
            f.seek(r.offset)
            fields, block = arc_to_warc.parse_record(gzip.decompress(f.read(r.length)))
        assert fields["WARC-Record-ID"] == r.record_id
        if r.record_type == "response" and r.capture is not None:
            assert block == captures[r.capture][1]
    assert len(sizes) > 1 and max(sizes.values()) < 1_300_000
    same = [r for r in rows if r.url == "http://same.example"]
    assert sorted(r.record_type for r in same) == ["response", "revisit", "revisit"]


def test_no_archives_make_an_empty_index(spark):
    assert arc_to_warc.convert_and_index(spark.createDataFrame([], "content binary")).count() == 0


def test_hilbert_steps_are_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = neighbours.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1)) == {1}


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(700, 12)).round(1)
    x[50:60] = x[40]  # ties
    rows = [(i, v.tolist(), "extra") for i, v in enumerate(x)]
    rows += [(700, None, ""), (800, [0.0] * 12, ""), (900, [float("nan")] * 12, ""), (901, [None] * 12, ""), (902, [1.0], ""), (903, [], "")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank string")
    got = neighbours.nearest(vectors, F.col("vec_id") % 20 == 0)
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got.collect()}
    assert len(found) == 350
    for q in range(0, 700, 20):
        d = np.sqrt(np.square(x - x[q]).sum(1))
        d[q] = np.inf
        for n, i in enumerate(np.lexsort((np.arange(700), d))[:10], 1):
            assert found[q, n] == (i, pytest.approx(d[i]))
    few = neighbours.nearest(vectors.filter("vec_id < 4"), F.col("vec_id") == 0)
    assert few.count() == 3
    assert neighbours.nearest(vectors.filter("false"), F.col("vec_id") == 0).count() == 0


def test_nearest_in_many_packs_of_clustered_queries(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PACK", 16)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(900, 6)) + 50 * rng.integers(0, 4, (900, 1))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r["rank"]): r.vec_id for r in neighbours.nearest(vectors, F.col("vec_id") % 9 == 0).collect()}
    assert len(found) == 1000
    for q in range(0, 900, 9):
        d = np.square(x - x[q]).sum(1)
        d[q] = np.inf
        assert [found[q, n] for n in range(1, 11)] == np.argsort(d)[:10].tolist()


def test_only_blocks_within_reach_meet_a_pack(spark):
    blocks = spark.createDataFrame([(i, [[10.0 * i, 0.0], [10.0 * i + 2, 0.0]]) for i in range(5)], "run long, vectors array<array<double>>")
    packs = [(0, [[1.0, 0.0]], [8.5]), (1, [[20.0, 0.0], [22.0, 0.0]], [1.0, 9.0]), (2, [[0.0, 0.0]], [float("inf")])]
    packed = spark.createDataFrame(packs, "pack long, queries array<array<double>>, reach array<double>")
    met = neighbours._meetings(neighbours._with_ball(blocks, "vectors"), neighbours._with_ball(packed, "queries", "reach"), 3)
    assert {tuple(r) for r in met.collect()} == {(0, 0), (1, 1), (2, 1), (3, 1), *((i, 2) for i in range(5))}


def test_rollup_follows_changes_and_repeated_commits(spark):
    ranks = b"\n".join(token_counts.base64.b64encode(bytes([i])) + b" %d" % i for i in range(256))  # a token for each byte
    folder = scratch(spark, "tests")
    schema = "source string, lang string, text string, old_text string, tokens string"
    batches = {
        "1": [("a", "en", "abc", None, ""), ("a", "en", "", None, ""), (None, None, "xy", None, ""), ("b", "de", "gone", None, "")],
        "2": [("a", "en", "abcde", "abc", ""), ("b", "de", None, "gone", ""), ("c", "fr", None, None, "")],
    }
    for name in ("1", "2", "2", "1"):
        token_counts.commit(token_counts.signed_counts(spark.createDataFrame(batches[name], schema), ranks, "bytes"), folder, name)
    rows = {tuple(r) for r in token_counts.totals(spark, folder).collect()}
    assert rows == {("a", "en", "bytes", 2, 5), (None, None, "bytes", 1, 2)}


def test_slopes_of_the_convolution_equal_finite_differences():
    rng = np.random.default_rng(12)
    widths, filters, parts = toxicity.WIDTHS, toxicity.FILTERS, toxicity.PARTS
    net = toxicity.ConvolutionalNet(np.zeros(1), [rng.normal(size=(w * parts, filters)) for w in widths], [rng.normal(size=filters) for _ in widths])
    net.weights, net.bias = rng.normal(size=len(widths) * filters), 0.3
    for n in (1, 2, 9):
        x = rng.normal(size=(n, parts))
        loss = lambda: -math.log(net.score(x))
        found, words, embedded = toxicity.slopes(net, x, 1.0)
        of_words = np.zeros((n + 1, parts))
        np.add.at(of_words, words, embedded)
        for values, slope in [*zip([*net.filters, *net.shifts, net.weights], found), (x, of_words[:n])]:
            for at in np.ndindex(values.shape):
                before, values[at] = values[at], values[at] + 1e-6
                up = loss()
                values[at] = before - 1e-6
                expected, values[at] = (up - loss()) / 2e-6, before
                assert slope[at] == pytest.approx(expected, abs=1e-5)


def test_the_convolution_equals_plain_loops():
    rng = np.random.default_rng(13)
    net = toxicity.ConvolutionalNet(np.zeros(1), [rng.normal(size=(w * toxicity.PARTS, toxicity.FILTERS)) for w in toxicity.WIDTHS])
    net.shifts = [rng.normal(size=toxicity.FILTERS) for _ in toxicity.WIDTHS]
    x = rng.normal(size=(7, toxicity.PARTS))
    padded = np.concatenate([x, np.zeros((5, toxicity.PARTS))])
    expected = [
        max(0, *(padded[i : i + w].ravel() @ kernel[:, f] + shift[f] for i in range(7)))
        for w, kernel, shift in zip(toxicity.WIDTHS, net.filters, net.shifts)
        for f in range(toxicity.FILTERS)
    ]
    assert net.pooled(x)[0] == pytest.approx(expected)


def test_the_training_sample_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(labelled, "LONGEST", 100)
    docs = documents(spark, ["a" * (i * 10) for i in range(20)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)] * 3, "doc_id long, toxic int")
    sample = labelled.training_sample(docs.unionAll(docs), labels, "toxic", lambda f: f >= 0, 5, 4, "lang").collect()
    assert len(sample) == len({r.doc_id for r in sample}) <= 8 and all(len(r.text) <= 100 and r.lang == "en" for r in sample)


def test_toxicity_is_learnt_from_every_labelled_document(spark):
    docs = spark.range(5000).withColumn("at", F.row_number().over(Window.orderBy(F.xxhash64("id"))))
    text = F.when(F.col("id") % 10 == 0, "calm words").when(F.col("at") > 4500, "zorkish").otherwise("bad words")
    docs = docs.select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("en").alias("lang"))
    labels = docs.select("doc_id", (F.col("text") != "calm words").cast("int").alias("toxic"))
    assert (toxicity.fit(docs, labels).evidence[toxicity.word_parts(b"zorkish")] > 0.5).all()


@pytest.mark.parametrize("kind, label", [(quality, "quality"), (toxicity, "toxic")])
def test_classifiers_on_held_out_documents(spark, odd, empty, kind, label):
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.1')}/{n}.parquet") for n in ("documents", "labels"))
    model = kind.fit(docs, labels)
    score = kind.score_quality if kind is quality else kind.score_toxicity
    rows = score(docs, model).join(labels, "doc_id").filter("held_out").toPandas()
    right = rows.predicted == rows[label]
    assert right[rows[label] == 1].mean() > 0.9 and right[rows[label] == 0].mean() > 0.95
    scored = score(odd, model)
    assert scored.count() == odd.count() and scored.filter("score is null or score < 0 or score > 1").count() == 0
    assert score(empty, model).count() == 0
    blank = kind.fit(empty, labels)
    assert score(odd, blank).filter("score <> 0.5").count() == 0
