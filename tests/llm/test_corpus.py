"""The corpus operators against brute-force versions on small rows made up for these tests."""

import hashlib
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wordloom.llm import curriculum, divergence, kneser_ney, near_duplicates, notices, perplexity, sharding, suffix_match, url_rules, warc, words

DOCS = "doc_id bigint, text string, lang string, source string, matched string, scores string"


def made_up_texts(n=60, seed=3):
    """Random words, near copies, exact copies, and odd rows: null, empty, blank, one word, repeats."""
    draw = random.Random(seed)
    vocabulary = [f"{a}{b}" for a in ("ka", "lo", "mi", "Tu", "né") for b in ("r", "n", "s", "x", "b", "q")]
    texts = [" ".join(draw.choice(vocabulary) for _ in range(draw.randint(5, 90))) for _ in range(n)]
    for k in range(0, n, 4):
        copy = texts[k].split(" ")
        copy[draw.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    return texts + texts[:3] + [None, "", " \n\t", "one", "one", "a b", "x\ny\nx\n\nx", "go " * 400]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns beyond the needed ones have names that operators use inside."""
    rows = [(i, t, ("en", "de", None)[i % 3], ("s1", "s2", "s3", None)[i % 7 % 4], "m", "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_words_are_told_apart_as_by_python(texts):
    column = pa.array([None if t is None else t.encode() for t in texts], type=pa.binary())
    hashes, first = words.word_hashes(column, words.NOT_SPACE)
    by_word = defaultdict(set)
    for t, low, high in zip(texts, first[:-1], first[1:], strict=True):
        own = (t or "").encode().lower().split()
        assert len(own) == high - low
        for w, h in zip(own, hashes[low:high], strict=True):
            by_word[w].add(int(h))
    assert all(len(x) == 1 for x in by_word.values()) and len({min(x) for x in by_word.values()}) == len(by_word)


def test_a_long_text_is_cut_between_words(monkeypatch):
    column = pa.array([b"alpha " * 5000 + b"z" * 9000 + b" end", b"alpha"])
    whole = words.word_hashes(column, words.NOT_SPACE)
    monkeypatch.setattr(words, "PIECE_BYTES", 1000)
    for a, b in zip(whole, words.word_hashes(column, words.NOT_SPACE), strict=True):
        assert np.array_equal(a, b)


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i : i + 2]) for i in range(len(w) - 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: r for r in near_duplicates.find_near_duplicates(docs, 2).collect()}
    assert [(found[i].n_shingles, found[i].component_id, found[i].kept) for i in range(len(sets))] == [(len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group, strict=True))]


def test_dropping_near_duplicates_keeps_columns_and_one_of_repeated_rows(docs):
    twice = docs.union(docs.where("doc_id < 5"))
    left = near_duplicates.drop_near_duplicates(twice, 2)
    kept = [r.doc_id for r in near_duplicates.find_near_duplicates(docs, 2).where("kept").collect()]
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(kept)


def test_blocks_of_a_cluster_find_the_same_groups(docs, monkeypatch):
    before = near_duplicates.find_near_duplicates(docs, 2).collect()
    monkeypatch.setattr(near_duplicates, "BLOCK_CLASSES", 1)
    assert sorted(before) == sorted(near_duplicates.find_near_duplicates(docs, 2).collect())


def test_contamination_equals_brute_force(spark, docs, texts):
    items = [("a", texts[5]), ("b", "one"), ("c", None), ("d", " ".join(texts[9].split()[:11])), ("d", texts[2]), (None, texts[7])]
    windows = defaultdict(set)
    for name, t in items:
        w = (t or "").encode().lower().translate(notices._WORD_BYTES).split()
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if w else 0):
            windows[tuple(w[k : k + n])].add(name)
    found = {r.doc_id: r for r in suffix_match.find_contamination(docs, spark.createDataFrame(items, "item_id string, text string")).collect()}
    for i, t in enumerate(texts):
        w, hit, names = (t or "").encode().lower().translate(notices._WORD_BYTES).split(), set(), set()
        for window, owners in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    names |= owners - {None}
        row = found[i]
        assert (row.n_words, row.n_hit, row.n_items) == (len(w), len(hit), len(names))
        assert row.items_sha256 == hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
    clean = suffix_match.remove_contaminated(docs, spark.createDataFrame(items, "item_id string, text string"))
    assert clean.columns == docs.columns and clean.count() == sum(not r.contaminated for r in found.values())


def test_benchmark_items_stay_with_the_texts_that_hold_them(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    texts = [item, "so one two three four five six seven eight nine ten and on", "nothing of the kind", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    rows = suffix_match.find_contamination(docs, spark.createDataFrame([("a", item)], "item_id string, text string")).collect()
    assert {r.doc_id: (r.n_hit, r.item_ids, r.longest_match, r.longest_at) for r in rows} == {
        0: (12, ["a"], 12, 0), 1: (10, ["a"], 10, 1), 2: (0, [], 0, None), 3: (0, [], 0, None),
    }


def test_model_probabilities_add_up_and_beat_word_frequencies(spark, docs, texts):
    rows = {r.doc_id: r for r in kneser_ney.score_held_out(docs).collect()}
    tokens = [(t or "").encode().lower().split() + [None] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    count = Counter(w for own, out in zip(tokens, held, strict=True) if not out for w in own)
    total = sum(count.values())
    for i, own in enumerate(tokens):
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in own)
        assert (rows[i].held_out, rows[i].n_tokens, rows[i].train_tokens) == (held[i], len(own), total)
        assert rows[i].n_known == sum(count[w] > 0 for w in own) and rows[i].base_score == pytest.approx(base)
    model = kneser_ney.train(docs)
    vocabulary = np.unique(np.concatenate([kneser_ney.token_pairs(pa.array([(t or "").encode()]))[1] for t in texts] + [np.array([1], dtype=np.uint64)]))
    for before in (kneser_ney.START[0], vocabulary[5], np.uint64(7)):
        chance, _ = kneser_ney.Lookup(model).probabilities(np.full(len(vocabulary), before, dtype=np.uint64), vocabulary)
        assert chance.sum() == pytest.approx(1)


def test_longer_sequences_tell_the_next_word(spark):
    """In these made-up texts the word after ``x`` depends on the word before it."""
    docs = spark.createDataFrame([(i, ("a x c", "b x d")[i % 2]) for i in range(40)], "doc_id bigint, text string")
    rows, _ = kneser_ney.sequences(pa.array([b"a x c", b"a x d"]), 3)
    vocabulary = np.append(np.unique(kneser_ney.sequences(pa.array([b"a b c d x"]), 3)[0][-1]), np.uint64(1))
    chances = {}
    for order in (2, 3):
        lookup = kneser_ney.Lookup(kneser_ney.train(docs, order))
        chances[order] = lookup.probabilities(rows[3 - order : -1], rows[-1])[0][[2, 6]]
        for at in (0, 1, 2, 6):
            whole = lookup.probabilities(np.repeat(rows[3 - order : -1, at : at + 1], len(vocabulary), axis=1), vocabulary)[0]
            assert abs(whole.sum() - 1) < 1e-6
    assert abs(chances[2][0] - chances[2][1]) < 1e-9 and chances[3][0] > 5 * chances[3][1]


def test_mix_meets_targets_and_caps(docs, texts):
    rows = curriculum.schedule_documents(docs).collect()
    sizes = [len((t or "").encode().split()) for t in texts]
    assert sorted((r.doc_id, r.size) for r in rows) == list(enumerate(sizes))
    targets = {r.source_size: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(sum(sizes)) and all(t <= 3 * s + 1e-6 for s, t in targets.items())
    for size, target in targets.items():
        own = [r for r in rows if r.source_size == size]
        assert abs(sum(r.copies * r.size for r in own) - target) <= max(r.size for r in own)
        assert all(0 <= t <= 1 for r in own for t in r.times) and all(len(r.times) == r.copies <= 3 for r in own)
    assert sorted(rows) == sorted(curriculum.schedule_documents(docs.repartition(5)).collect())


def test_every_copy_has_its_place_in_the_mixed_corpus(docs):
    rows = curriculum.place_documents(docs.unionByName(docs.limit(3))).collect()
    planned = curriculum.schedule_documents(docs.unionByName(docs.limit(3))).collect()
    assert sorted((r.doc_id, r.size, r.taken, r.times) for r in rows) == sorted((r.doc_id, r.size, r.copies * r.size, r.times) for r in planned)
    order = sorted((place, time) for r in rows for time, place in zip(r.times, r.places, strict=True))
    assert [place for place, _ in order] == list(range(sum(r.copies for r in planned)))
    assert [time for _, time in order] == sorted(time for _, time in order) and any(not r.places for r in rows)


def test_shards_are_exact_and_complete(docs, texts):
    rows = sharding.shuffle_into_shards(docs, 7).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_copies_part_and_taken_names_are_kept(spark, monkeypatch):
    """Every row three times, over many parts and blocks, with columns named as the new ones."""
    monkeypatch.setattr(sharding, "ROWS_PER_PART", 50)
    table = spark.range(1000).selectExpr("id as doc_id", "concat('text ', id) as text", "'x' as shard", "cast(null as int) as Slot")
    rows = sharding.shuffle_into_shards(table.union(table).union(table), 4).collect()
    assert rows[0].__fields__ == ["doc_id", "text", "shard", "Slot", "_shard", "_slot"]
    assert sorted(r.doc_id for r in rows) == sorted(3 * list(range(1000)))
    order = {(r._shard, r._slot): r.doc_id for r in rows}
    assert sorted(order) == [(shard, slot) for shard in range(4) for slot in range(750)]
    # By chance, about two of the 3,000 rows stand before a copy of theirs.
    assert sum(order.get((shard, slot + 1)) == doc_id for (shard, slot), doc_id in order.items()) < 12
    places = np.array([order[0, slot] for slot in range(750)])
    assert abs(np.corrcoef(places, np.arange(750))[0, 1]) < 0.15


def test_shards_follow_the_order_of_a_stored_table(spark, tmp_path):
    spark.range(4000).selectExpr("id as doc_id", "cast(null as string) as text").repartitionByRange(5, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{tmp_path}/sorted")
    stored = spark.read.parquet(f"{tmp_path}/sorted")
    rows = sharding.shuffle_into_shards(stored, 3, stretch=sharding.stored_stretches(stored, 100)).collect()
    assert sorted(Counter(r.shard for r in rows).values()) == [1333, 1333, 1334]
    for shard in range(3):
        own = [r.doc_id for r in sorted((r for r in rows if r.shard == shard), key=lambda r: r.slot)]
        assert [r.slot for r in sorted(rows, key=lambda r: r.slot) if r.shard == shard] == list(range(len(own)))
        assert own != sorted(own) and all(later > earlier - 100 for earlier, later in zip(own, own[1:], strict=False))
    assert sharding.stored_stretches(stored.groupBy("doc_id").count()) is None


def test_count_table_has_hypergeometric_means():
    total = np.zeros((2, 2))
    for seed in range(400):
        table = np.array(sharding.count_table([30, 10], [25, 15], seed))
        assert table.sum(axis=1).tolist() == [30, 10] and table.sum(axis=0).tolist() == [25, 15]
        total += table
    assert total[0, 0] / 400 == pytest.approx(30 * 25 / 40, abs=0.3)


def test_urls_follow_the_longest_site_rule(spark):
    urls = {1: ("http://a.EXAMPLE.org/es/x", "example.org/es/", "block"), 2: ("https://example.org/en/12?q#f", "example.org/en/1", "block"), 3: ("http://b.org/", "org/", "allow"), 4: ("http://b.org", None, "allow"), 5: (None, None, "allow"), 6: ("no scheme/es/", None, "allow"), 7: ("http://best-casino.net/x", None, "block"), 8: ("http://casinos.net/x", None, "allow"), 9: ("http://notexample.net/en/1", None, "allow")}
    rules = [url_rules.site_rule(s, v) for s, v in (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"))]
    pages = spark.createDataFrame([(k, v[0]) for k, v in urls.items()] * 2, "page_id bigint, url string")
    rows = url_rules.judge_urls(pages, rules + url_rules.default_rules()).collect()
    assert len(rows) == 2 * len(urls) and all((r.rule, r.verdict) == urls[r.page_id][1:] for r in rows)


def test_default_url_rules_cover_kinds_of_junk_sites_and_queries(spark):
    """Made-up addresses."""
    blocked = ["http://free-bets.net/a", "http://x@ads.track.example/", "https://m.Cheap-Pills.com", "http://adult-x.org/1", "http://crack.example:80/x", "http://a.org/go?to=casino", "http://a.org/?q=1&x=VIAGRA#top"]
    allowed = ["http://a.org/all-bets-are-off", "http://a.org?ref=ads", "http://a.org/adult-education", "http://alphabets.org/", "http://a.org/?u=http://ads.example/", "http://specialist.org/cialist"]
    pages = spark.createDataFrame(list(enumerate(blocked + allowed)), "page_id bigint, url string")
    rows = url_rules.judge_urls(pages, [*url_rules.default_rules(), url_rules.site_rule("evil.example/", "block")]).collect()
    assert {r.page_id for r in rows if r.verdict == "block"} == set(range(len(blocked)))
    rows = url_rules.judge_urls(spark.createDataFrame([(1, "http://a.org?u=b.evil.example/")], pages.schema), [url_rules.site_rule("evil.example/", "block")]).collect()
    assert rows[0].verdict == "allow"


def test_archives_return_what_was_written(spark):
    long = "<p>ü</p>" * 300
    pages = [(1, "http://a/\r\nX: y", long), (2, None, long), (3, "http://b/", "short"), (4, "http://c/", "short"), (5, "http://d/", None)] + [(k, "http://e/", f"{k} " * 4000) for k in range(6, 60)]
    rows = {r.page_id: r for r in warc.archive_round_trip(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    for k, _, html in pages:
        payload = (html or "").encode()
        assert tuple(rows[k])[1:] == (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if k == 1 else "response", 2 if k == 1 else None)


def test_notices_are_found_despite_errors(spark):
    rows = [(1, "MIT  License, and again: mit-license"), (2, "x Permision is hereby granted, free of charge, to any persn obtaining a copy"), (3, "permission granted"), (4, None), (5, "summit license")]
    found = {r.doc_id: r for r in notices.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].labels) == (2, 0, 4, "mit")
    assert (found[2].base_labels, found[2].labels, found[2].spans[0].first_word) == ("", "mit", 1) and 0.9 < found[2].score < 1
    assert [found[k].labels for k in (3, 4, 5)] == ["", "", ""] and found[4].n_words == 0


def test_quality_rules_tell_good_from_bad(spark):
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.01')}/{t}.parquet") for t in ("documents", "labels"))
    truth = labels.select("doc_id", "quality")
    for judged, least_caught in ((divergence.judge_by_divergence(docs), 0.7), (perplexity.judge_by_perplexity(docs, labels), 0.7)):
        share = {r.quality: r.kept for r in judged.join(truth, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
        assert share[1] > 0.95 and share[0] < 1 - least_caught


def test_a_rare_language_has_its_own_threshold_whatever_the_sample(spark):
    """Made-up texts: the rare language draws from many more words, so its good texts are less likely."""
    draw = random.Random(5)
    langs = ["common" if i % 10 else "rare" for i in range(1500)]
    rows = [(i, lang, " ".join(f"{lang}{draw.randrange(400 if lang == 'rare' else 20)}" for _ in range(40))) for i, lang in enumerate(langs)]
    docs, labels = spark.createDataFrame(rows, "doc_id bigint, lang string, text string"), spark.createDataFrame([(i, 1, 0) for i in range(1500)], "doc_id bigint, quality int, toxic int")
    judged = perplexity.judge_by_perplexity(docs, labels, noise=0.0, sample_texts=60).join(docs, "doc_id").collect()
    edges = {lang: {r.threshold for r in judged if r.lang == lang} for lang in ("rare", "common")}
    assert all(len(x) == 1 for x in edges.values()) and min(edges["rare"]) > max(edges["common"]) + 0.3
    for lang in edges:
        kept = [r.kept for r in judged if r.lang == lang]
        assert 0.95 < sum(kept) / len(kept) < 1
    assert perplexity.keep_good_texts(docs, labels, noise=0.0, sample_texts=60).count() == sum(r.kept for r in judged)


def test_the_quality_model_learns_from_all_trusted_texts_but_those_for_thresholds(spark, monkeypatch):
    class Counted(Exception):
        pass

    def count(texts):
        raise Counted(texts.count())

    monkeypatch.setattr(kneser_ney, "train", count)
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.lit("a b").alias("text"))
    with pytest.raises(Counted) as found:
        perplexity.judge_by_perplexity(docs, docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")))
    assert abs(found.value.args[0] - 30_000) < 600


def test_empty_tables_give_empty_results(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([], "item_id string, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    results = [near_duplicates.find_near_duplicates(none), suffix_match.find_contamination(none, items), kneser_ney.score_held_out(none), curriculum.mix(none), sharding.shuffle_into_shards(none)]
    results += [divergence.judge_by_divergence(none), perplexity.judge_by_perplexity(none, labels), notices.scan_licenses(none)]
    assert all(r.count() == 0 for r in results)
