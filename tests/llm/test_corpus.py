"""Operators that compare texts across the corpus, against brute force."""

import time
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from macrospark.llm import decontaminate, lines, mixing, simhash, substrings
from macrospark.llm.graph import components
from macrospark.llm.shared import written

SCHEMA = "doc_id long, text string"


def groups(items, linked):
    """The smallest member of each item's connected group."""
    root = {x: x for x in items}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for i, a in enumerate(items):
        for b in items[:i]:
            if linked(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {x: find(x) for x in items}


def prose(chance, n, vocabulary=400):
    return " ".join(f"w{chance.randrange(vocabulary)}" for _ in range(n))


def edited(chance, text, n):
    words = text.split(" ")
    for _ in range(n):
        words[chance.randrange(len(words))] = f"e{chance.randrange(99)}"
    return " ".join(words)


def test_components_of_a_long_path_and_a_hub(spark):
    path = [(i, i + 1) for i in range(100, 140)]
    hub = [(500, i) for i in range(1, 60)] + [(7, 7)]
    found = components(spark.createDataFrame(path + hub, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in found} == {**{i: 100 for i in range(100, 141)},
                                                    **{i: 1 for i in [*range(1, 60), 500]}}
    assert components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if words and 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark, odd, chance):
    base = [prose(chance, 200) for _ in range(8)]
    rows = [(i, edited(chance, chance.choice(base), chance.randint(0, 6))) for i in range(100, 220)]
    docs = spark.createDataFrame(rows, SCHEMA).union(odd.select("doc_id", "text"))
    found = simhash.near_duplicates(docs).collect()
    texts = docs.collect()
    prints = {plain_fingerprint(r.text) for r in texts}
    group = groups(sorted(prints), lambda a, b: (a ^ b).bit_count() <= 3)
    first = defaultdict(lambda: 1 << 60)
    for r in texts:
        root = group[plain_fingerprint(r.text)]
        first[root] = min(first[root], r.doc_id)
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found) == Counter(
        (r.doc_id, plain_fingerprint(r.text), first[group[plain_fingerprint(r.text)]]) for r in texts)
    assert simhash.drop_near_duplicates(docs).count() == len(set(first.values()))
    assert simhash.drop_near_duplicates(odd.limit(0)).columns == odd.columns


def test_simhash_links_dense_clusters(spark, chance):
    centre = chance.getrandbits(64)
    prints = sorted({centre ^ sum(1 << b for b in chance.sample([0, 1, 9, 13, 33, 40, 50, 62, 63], chance.randint(0, 4)))
                     for _ in range(400)} | {chance.getrandbits(64) for _ in range(50)})
    table = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "fingerprint long")
    found = {r.node % (1 << 64): r.component for r in
             components(simhash.fingerprint_links(table), "a", "b").collect()}
    wanted = groups(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    assert len({found.get(p, p) for p in prints}) == len(set(wanted.values()))


@cache
def shingles(line):
    """The different runs of five characters of a line, or the short line itself."""
    return frozenset(line[i:i + 5] for i in range(max(1, len(line) - 4)))


def alike(a, b):
    return len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))


def test_similarity_of_lines(chance):
    left = [prose(chance, chance.randint(1, 60)) for _ in range(200)] + ["é" * 9, "a", "abcabcabcabc", "x" * 50]
    right = [edited(chance, line, chance.randint(0, 9)) for line in left[:200]] + ["é" * 5, "b", "cabcabcab", "xxxxx"]
    assert lines.jaccard(pa.array(left), pa.array(right)).tolist() == [alike(a, b) for a, b in zip(left, right)]
    assert len(lines.jaccard(pa.array([], pa.string()), pa.array([], pa.string()))) == 0


def test_repeated_lines(spark, odd, chance):
    base = [prose(chance, chance.randint(1, 40)) for _ in range(25)]
    rows = [(i, "\n".join(chance.choice([edited(chance, chance.choice(base), chance.randint(0, 2)), " ", "",
                                         prose(chance, 20)]) for _ in range(5))) for i in range(120)]
    places = defaultdict(list)
    for doc, text in rows:
        for n, line in enumerate(text.split("\n")):
            if line.strip():
                places[line].append((doc, n))
    group = groups(sorted(places), lambda a, b: alike(a, b) >= 0.8)
    first = {}
    for line, at in places.items():
        first[group[line]] = min(first.get(group[line], (1 << 60, 0)), *at)
    wanted = {(p, first[group[line]]) for line, at in places.items() for p in at if p != first[group[line]]}
    docs = spark.createDataFrame(rows, SCHEMA)
    found = lines.repeated_lines(docs).collect()
    assert {((r.doc_id, r.number), (r.kept_doc_id, r.kept_number)) for r in found} == wanted
    kept = [line for r in lines.drop_repeated_lines(docs).collect() for line in r.text.split("\n") if line.strip()]
    assert len(kept) == len(first)
    assert lines.drop_repeated_lines(odd).columns == odd.columns
    assert lines.drop_repeated_lines(odd.limit(0)).count() == 0


def test_large_bands_lose_no_line(spark, chance):
    base = prose(chance, 60)
    rows = [(i, edited(chance, base, 1)) for i in range(300)]
    assert lines.repeated_lines(spark.createDataFrame(rows, SCHEMA)).count() == 299


def test_lines_that_share_a_passage_are_paired_by_the_rest(spark, chance):
    passage = prose(chance, 60)
    own = [f"{passage} {prose(chance, chance.randint(8, 30), 5000)}" for _ in range(150)]
    texts = own + [edited(chance, line, chance.randint(1, 3)) for line in own[:50]]
    table = spark.createDataFrame([(i, t, len(shingles(t)), i) for i, t in enumerate(texts)],
                                  "line long, text string, size long, group long")
    found = {(r.a, r.b) for r in lines.pairs_by_rare_shingles(table, 0.8).collect()}
    wanted = {(a, b) for a in range(len(texts)) for b in range(a) if alike(texts[a], texts[b]) >= 0.8}
    assert wanted and wanted <= found


def test_strangers_and_crowds_of_a_band_are_compared(spark, chance, monkeypatch):
    # Lines of made-up bands: a family, and others, some alike among themselves.
    monkeypatch.setattr(lines, "STRANGERS", 8)

    def band(key, strangers):
        made = [prose(chance, 30) for _ in range(strangers + 1)]
        return [(key, edited(chance, t, 1)) for t in made[:1] * 20 + made[1:] + made[1:4]]

    rows = [(key, i, t) for i, (key, t) in enumerate(band(1, 4) + band(2, 30))]
    text, pivot = {i: t for _, i, t in rows}, {k: min(i for m, i, _ in rows if m == k) for k in (1, 2)}
    data = np.frombuffer("".join(text.values()).encode(), np.uint8)
    ends = np.cumsum([len(t.encode()) for t in text.values()])
    sketch = lines.sketches(lines.signatures(data, np.append(0, ends[:-1]), ends)).view(np.int64).tolist()
    tested = {(i, pivot[k]) for k, i, _ in rows if i != pivot[k]}
    met = spark.createDataFrame([(k, i, sketch[i], pivot[k], sketch[pivot[k]]) for k, i, _ in rows if i != pivot[k]],
                                "key long, line long, sketch long, pivot long, pivot_sketch long")
    links = [(a, b) for a, b in tested if alike(text[a], text[b]) >= 0.8]
    groups = components(spark.createDataFrame(links, "a long, b long"), "a", "b")
    root = {r.node: r.component for r in groups.collect()}
    held = spark.createDataFrame(list(text.items()), "line long, text string")
    found = {(r.a, r.b) for r in lines.pairs_apart(met, groups, lambda _: held, 0.8).collect()}
    wanted = {(i, j) for k, i, a in rows for m, j, b in rows if k == m and j < i and alike(a, b) >= 0.8
              and root.get(i, i) != root.get(j, j)} - tested
    assert wanted and wanted <= found and not found & tested


def test_a_band_gives_no_more_links_than_lines(spark, chance):
    base = [prose(chance, 40) for _ in range(3)]
    texts = [edited(chance, chance.choice(base), chance.randint(1, 3)) for _ in range(90)]
    met = spark.createDataFrame([(1, i, 0, 0, 0) for i in range(1, 90)],
                                "key long, line long, sketch long, pivot long, pivot_sketch long")
    alone = spark.createDataFrame([], "node long, component long")
    held = spark.createDataFrame(list(enumerate(texts)), "line long, text string")
    found = lines.pairs_apart(met, alone, lambda _: held, 0.8)
    assert found.count() < len(texts) and all(alike(texts[r.a], texts[r.b]) >= 0.8 for r in found.collect())
    group = {r.node: r.component for r in components(found, "a", "b").collect()}
    wanted = groups(range(90), lambda a, b: alike(texts[a], texts[b]) >= 0.8)
    assert [group.get(i, i) for i in range(90)] == [wanted[i] for i in range(90)]


def test_sketches_tell_similar_lines_from_others(spark, chance):
    left = [prose(chance, chance.randint(15, 60), 5000) for _ in range(600)]
    right = [edited(chance, line, 1) if i % 2 else prose(chance, 30, 5000) for i, line in enumerate(left)]

    def sketch(texts):
        data, ends = np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum([len(t.encode()) for t in texts])
        return lines.sketches(lines.signatures(data, np.append(0, ends[:-1]), ends)).view(np.int64).tolist()

    table = spark.createDataFrame([(alike(*ab), *s) for ab, s in zip(zip(left, right), zip(sketch(left), sketch(right)))],
                                  "alike double, a long, b long")
    passed = lines.may_be_alike("a", "b", 0.8)
    assert table.where("alike >= 0.8").where(~passed).count() == 0
    assert table.where("alike < 0.3").where(passed).count() <= 0.05 * table.where("alike < 0.3").count()


def test_lines_meet_their_pivot_across_batches():
    rows = [(1, 5, 50), (2, 3, 30), (2, 3, 30), (2, 4, 40), (2, 4, 40), (2, 9, 90), (3, 1, 10), (4, 1, 10), (4, 2, 20)]
    wanted = [(2, 4, 40, 3, 30), (2, 9, 90, 3, 30), (4, 2, 20, 1, 10)]
    for size in range(1, 10):
        batches = [pa.table([pa.array(c) for c in zip(*rows[i:i + size])], names=["key", "line", "sketch"]).to_batches()[0]
                   for i in range(0, len(rows), size)]
        assert [tuple(r.values()) for b in lines.meet(iter(batches)) for r in b.to_pylist()] == wanted


def plain_cut(rows):
    first = {}
    for doc, text in rows:
        raw = (text or "").encode()
        for p in range(len(raw) - 49):
            first[raw[p:p + 50]] = min(first.get(raw[p:p + 50], 1 << 60), doc)
    for doc, text in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw) + 1)
        for p in range(len(raw) - 49):
            if first[raw[p:p + 50]] < doc:
                gone[p:p + 50] = b"\1" * 50
        spans = sum(gone[k] > (gone[k - 1] if k else 0) for k in range(len(raw)))
        yield doc, len(raw), sum(gone), spans, bytes(x for x, y in zip(raw, gone) if not y)


def test_repeated_substrings(spark, odd, chance):
    def noise(n):
        return "".join(chance.choice("abcdé ") for _ in range(n))
    passages = [noise(chance.randint(30, 200)) for _ in range(10)] + ["a" * 70, "ab" * 60]
    rows = [(i, "".join(chance.choice([noise(chance.randint(1, 60)),
                                       chance.choice(passages)[chance.randint(0, 20):chance.randint(40, 200)]])
                        for _ in range(chance.randint(0, 9)))) for i in range(150)] + [(200, None), (201, "a" * 500)]
    docs = spark.createDataFrame(rows, SCHEMA)
    rows_per_batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        for n in (rows_per_batch, "37"):  # groups that span batches, too
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", n)
            found = substrings.cut_repeats(docs).collect()
            assert sorted((*r[:4], bytes(r.kept)) for r in found) == sorted(plain_cut(rows))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    assert substrings.cut_repeats(odd).count() == odd.count()
    assert substrings.cut_repeats(odd.limit(0)).count() == 0


def test_many_phrases_under_one_trigger(spark, chance):
    passage = prose(chance, 30)
    rows = [(i, f"{prose(chance, chance.randint(0, 9))} {passage[chance.randint(0, 9):]} {prose(chance, 12)}")
            for i in range(120)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for most in (3, 50, 1000):
        found = substrings.cut_repeats(docs, most=most).collect()
        assert sorted((*r[:4], bytes(r.kept)) for r in found) == sorted(plain_cut(rows))


def test_leaks_match_brute_force(spark, odd, chance):
    items = [(i, prose(chance, n)) for i, n in enumerate((4, 15, 15, 23, 40, 55))] + [(9, None)]
    rows = []
    for doc in range(80):
        item = edited(chance, chance.choice(items[:6])[1], chance.randint(0, 1))
        rows.append((doc, f"{prose(chance, chance.randint(0, 50))} {item}\n{prose(chance, 30)}".upper()))

    def shingles(text):
        words = text.lower().split()
        return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    wanted = {}
    for doc, text in rows:
        for item, wording in items[1:6]:
            held, whole = shingles(text), Counter(shingles(wording))
            size = whole.total()
            wanted[doc, item] = max(decontaminate.similarity(Counter(held[a:a + size]), whole)
                                    for a in range(max(1, len(held) - size + 1)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {(r.doc_id, r.item_id): r.similarity for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert found == {k: v for k, v in wanted.items() if v >= 0.8}
    left = decontaminate.drop_leaks(docs.union(odd.select("doc_id", "text")), benchmark)
    assert left.where("doc_id >= 9").count() == len({d for d, _ in rows if d >= 9} - {d for d, _ in found})
    assert decontaminate.find_leaks(odd, benchmark.limit(0)).count() == 0


def test_mix_meets_targets(spark, odd, chance):
    rows = [(i, prose(chance, chance.randint(0, 200)), chance.choice(["a", "b", "b", "b", None])) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs, block_words=64)
    found = mixing.words_taken(mix).collect()
    sizes, taken = Counter(), Counter()
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert r.taken <= 2 * r.size
    total = 1.5 * sizes.total()
    # Weights 3, 1, 2 for a, b, null: what a and null cannot take goes to b.
    wanted = {"a": 2 * sizes["a"], None: 2 * sizes[None]}
    wanted["b"] = total - sum(wanted.values())
    assert {k: round(v) for k, v in wanted.items()} == {k: taken[k] for k in wanted} or all(
        abs(taken[k] - v) <= 1 for k, v in wanted.items())
    again = mixing.mix_sources(docs.repartition(3), block_words=64).pieces
    assert again.exceptAll(mix.pieces).count() == 0
    assert mixing.words_taken(mixing.mix_sources(odd)).count() == odd.count()
    assert mixing.mix_sources(odd.limit(0)).pieces.count() == 0


def test_documents_with_one_id_or_none_stay_apart(spark, chance):
    # Made-up texts: all differ, but ids repeat or are missing.
    line, item = prose(chance, 30, 5000), prose(chance, 30, 5000)
    own = [f"{prose(chance, 20 + 15 * k, 5000)} {k}" for k in range(6)]
    texts = [f"{text}\n{line}" for text in own]
    ids = [None, None, None, 7, 7, 7]
    docs = spark.createDataFrame(list(zip(ids, texts)), SCHEMA)
    assert sorted(r.text for r in simhash.drop_near_duplicates(docs).collect()) == sorted(texts)
    twice = docs.union(docs.limit(2))
    assert sorted(r.text for r in simhash.drop_near_duplicates(twice).collect()) == sorted(texts)

    assert lines.repeated_lines(docs).count() == 5
    left = [r.text for r in lines.drop_repeated_lines(docs).collect()]
    assert sorted(text.split("\n")[0] for text in left) == sorted(own) and sum(line in text for text in left) == 1

    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    more = docs.union(spark.createDataFrame([(None, item), (7, f"{item} x")], SCHEMA))
    assert sorted(r.text for r in decontaminate.drop_leaks(more, benchmark).collect()) == sorted(texts)

    found = substrings.cut_repeats(docs).collect()
    assert sorted((r.doc_id or 0, r.n_bytes) for r in found) == sorted((i or 0, len(t)) for i, t in zip(ids, texts))
    assert sorted(r.n_removed >= len(line) for r in found) == [False] + [True] * 5
    assert all(any(bytes(r.kept).decode().startswith(text) for text in own) for r in found)


def test_mix_holds_the_words_of_its_documents(spark, chance):
    # Made-up texts; some share a doc_id or have none.
    rows = [(chance.choice([None, i, 7]), prose(chance, chance.randint(1, 200)).replace(" w1", "\n\tw1"), "s")
            for i in range(60)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), block_words=64)
    pieces = mix.pieces.collect()
    texts = defaultdict(dict)
    for r in pieces:
        assert len(r.text.split()) == r.words and r.source == "s"
        held = texts[r.start, r.doc_id].setdefault(r.first_word, r.text)
        assert held.startswith(r.text) or r.text.startswith(held)
        texts[r.start, r.doc_id][r.first_word] = max(held, r.text, key=len)
    whole = Counter((doc, "".join(parts[k] for k in sorted(parts))) for (_, doc), parts in texts.items())
    assert whole == Counter((doc, text) for doc, text, _ in rows)
    slots = defaultdict(int)
    for r in pieces:
        slots[r.shard, r.place] += r.words
    assert max(slots.values()) == 64


def test_pipeline_keeps_columns_and_clean_documents(spark, odd, chance, tmp_path):
    clean = [(i, prose(chance, 120, 5000)) for i in range(40)]
    item = prose(chance, 30, 5000)
    rows = clean + [(50, clean[0][1]), (51, f"{prose(chance, 60, 5000)} {item}"), (52, "bad"), (53, None)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("source", F.lit("s"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "source"]
    assert sorted(r.doc_id for r in docs.collect()) == list(range(40))
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in mixed.select("doc_id").distinct().collect()} <= set(range(40))
    assert all(r.text in clean[r.doc_id][1] and r.source == "s" for r in mixed.collect())
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd.limit(0), str(tmp_path)).count() == 0
        stage(spark, odd, str(tmp_path)).count()


def test_written_tables_leave_no_shuffled_files(spark):
    def shuffled():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if "/shuffle_" in name}

    before = shuffled()
    rows = written(spark.range(1000).repartition(4, "id"), "numbers")
    end = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffled() - before
    assert rows.count() == 1000


def test_strings_are_settled_across_batches():
    string, doc, start = np.array([1, 1, 1, 2, 2, 2, 3]), np.array([4, 4, 5, 7, 8, 9, 1]), np.arange(7)
    whole = pa.RecordBatch.from_arrays([string, doc, start], ["string", "doc", "start"])
    for size in (1, 2, 7):
        batches = [whole.slice(i, size) for i in range(0, 7, size)]
        found = pa.Table.from_batches(substrings.settle_strings(iter(batches)))
        assert found["doc"].to_pylist() == [5, 8, 9] and found["start"].to_pylist() == [2, 4, 5]
