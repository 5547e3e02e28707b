"""Dictionary files, uploads and gaps, and money amounts, on small tables made up for these tests and against plain Python."""

import unicodedata
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

import pytest

from tests.conftest import data_dir
from wordloom.functions.xmldict import parse_dictionary_xml
from wordloom.plans import dictionaries
from wordloom.sources import dictionary as D
from wordloom.sources.tables import read_table, read_tweets


def test_a_written_dictionary_reads_back_equal(spark, tmp_path):
    pairs = {("PERSON", "Ana & Bo <x>"), ("PERSON", "a\r\nb\tc"), ("PERSON", "a \n b"), ("LOCATION", "São &amp; Co"), ("DATE", "]]>"), ("PERSON", "~")}
    path = str(tmp_path / "people.xml")
    for some in (pairs, pairs - {("DATE", "]]>")}):  # the second run replaces the file
        D.write_dictionary_file(spark.createDataFrame([*some, *some], "entity_type string, entry string").repartition(3), path)
        got = D.read_dictionary_file(spark, path).select("entity_type", "entry").collect()
        assert Counter(map(tuple, got)) == Counter(some)
        files = spark.createDataFrame([(1, open(path, encoding="utf-8", newline="").read())], "file_id bigint, xml string")
        assert D.validate_dictionary(files).count() == 0
        assert len(ET.parse(path).getroot()) == len({t for t, _ in some})


def test_missing_and_malformed_files_are_errors(spark, tmp_path):
    with pytest.raises(D.DictionaryError):
        D.read_dictionary_file(spark, str(tmp_path / "none.xml"))
    (tmp_path / "cut.xml").write_text('<dictionary><entity id="PERSON"><entry>Ana')
    with pytest.raises(D.DictionaryError):
        D.read_dictionary_file(spark, str(tmp_path / "cut.xml"))


def test_the_merged_dictionary_is_published_whole(spark):
    want = {(r.entity_type, r.entry) for r in dictionaries.merged_dictionary(spark, data_dir("sf0.001")).collect()}
    for _ in range(2):
        assert Counter(map(tuple, dictionaries.dictionary_export(spark, data_dir("sf0.001")).collect())) == Counter(want)


def pairs_of(xml):
    blocks = parse_dictionary_xml(xml)["blocks"]
    types = ("PERSON", "LOCATION", "ORGANIZATION", "MONEY", "PERCENT", "DATE", "TIME")
    return {(b["id"].upper(), e) for b in blocks if b["has_id"] and b["id"].upper() in types for e in b["entries"]}


def test_upload_changes(spark):
    uploads = defaultdict(list)
    for f in read_table(spark, data_dir("sf0.001"), "dictionary_files").collect():
        uploads[f.path].append((f.uploaded_at, f.file_id, f.xml))
    texts = {r.tweet_id: r.text or "" for r in read_tweets(spark, data_dir("sf0.001")).collect()}.values()
    want = set()
    for path, files in uploads.items():
        if len(files) > 1:
            before, now = (pairs_of(x) for *_, x in sorted(files)[-2:])
            want |= {(path, t, e, "added" if (t, e) in now else "dropped", sum(e in text for text in texts)) for t, e in before ^ now}
    assert want and set(map(tuple, dictionaries.dictionary_upload_changes(spark, data_dir("sf0.001")).collect())) == want


def plain(name):
    return " ".join(unicodedata.normalize("NFC", name).lower().split())


def runs(tokens):
    """Type and words of each run of tokens with one tag."""
    out, before = [], None
    for t in tokens:
        if t.ner != before:
            out.append((t.ner, []))
        out[-1][1].append(t.word)
        before = t.ner
    return out


def test_gaps_are_the_names_that_no_dictionary_holds(spark):
    known = {(r.entity_type, plain(r.entry)) for r in dictionaries.merged_dictionary(spark, data_dir("sf0.001")).collect()}
    spellings, posts = defaultdict(Counter), defaultdict(set)
    rows = read_table(spark, data_dir("sf0.001"), "tweet_annotations").where("annotator = 'tagger-a/3.2'").collect()
    for row in rows:
        for sentence in row.sentences:
            for kind, words in runs(sentence.tokens):
                name = " ".join(words)
                if kind in ("PERSON", "ORGANIZATION", "LOCATION") and (kind, plain(name)) not in known:
                    spellings[kind, plain(name)][name] += 1
                    posts[kind, plain(name)].add(row.tweet_id)
    want = {(*k, min(c, key=lambda s: (-c[s], s.encode())), c.total(), len(posts[k])) for k, c in spellings.items()}
    assert want and set(map(tuple, dictionaries.dictionary_gaps(spark, data_dir("sf0.001")).collect())) == want
