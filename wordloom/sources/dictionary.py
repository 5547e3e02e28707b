"""Entity dictionaries uploaded as XML files.

``dictionary_files`` holds one row per upload: ``file_id, path, xml,
uploaded_at``.  A path uploaded again is a new version; the current one is
the latest ``uploaded_at`` (ties to the larger ``file_id``).  A dictionary may also
be a file of its own: :func:`write_dictionary_file` and :func:`read_dictionary_file`.
"""

from __future__ import annotations

from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.xmldict import parse_dictionary
from wordloom.operators.common import check_entity_type
from wordloom.schemas import ENTITY_TYPES
from wordloom.session import fresh_dir


class DictionaryError(ValueError):
    """A dictionary is missing or not well-formed."""


def parsed_files(files: DataFrame) -> DataFrame:
    """``files`` with a ``parsed`` struct: malformed flag and blocks in order."""
    return files.withColumn("parsed", parse_dictionary("xml"))


def latest_uploads(files: DataFrame) -> DataFrame:
    """One row per path: its latest upload (ties go to the larger file_id)."""
    latest = F.max(F.struct("uploaded_at", "file_id"))
    picked = files.groupBy("path").agg(latest.alias("k")).select(
        "path", F.col("k.uploaded_at").alias("uploaded_at"), F.col("k.file_id").alias("file_id")
    )
    return files.join(picked, ["path", "uploaded_at", "file_id"], "left_semi")


def flatten_entries(parsed: DataFrame) -> DataFrame:
    """file_id, entity_type, entry_idx, entry for every usable entry.

    Blocks whose id, ignoring case, is not one of the seven types are
    skipped; repeated blocks of one type merge in document order; entries are
    numbered per file and type from 0, repeats kept.
    """
    types = F.array(*[F.lit(t) for t in ENTITY_TYPES])
    per_type = parsed.select("file_id", "parsed", F.explode(types).alias("entity_type"))
    # Merge the blocks of one type inside the file's own row: no shuffle.
    merged = F.flatten(
        F.transform(
            F.filter("parsed.blocks", lambda b: b["has_id"] & (F.upper(b["id"]) == F.col("entity_type"))),
            lambda b: b["entries"],
        )
    )
    return per_type.select(
        "file_id", "entity_type", F.posexplode(merged).alias("entry_idx", "entry")
    ).select("file_id", "entity_type", F.col("entry_idx").cast("int"), "entry")


def read_dictionary(files: DataFrame) -> DataFrame:
    """Every usable entry of every upload: file_id, entity_type, entry_idx, entry."""
    return flatten_entries(parsed_files(files))


def validate_dictionary(files: DataFrame) -> DataFrame:
    """Every breach of the dictionary file schema: file_id, entity_idx, problem.

    Problems: ``malformed`` (not well-formed XML; nothing else is reported),
    ``no_entity`` (no entity block), ``missing_id``, ``unknown_id`` (an id not
    exactly one of the seven types; case counts) and ``bad_child`` (a block
    with a child other than ``entry``).
    """
    p = parsed_files(files).select("file_id", "parsed")
    file_level = p.select(
        "file_id",
        F.lit(None).cast("int").alias("entity_idx"),
        F.when(F.col("parsed.malformed"), F.lit("malformed"))
        .when(F.size("parsed.blocks") == 0, F.lit("no_entity"))
        .alias("problem"),
    ).where(F.col("problem").isNotNull())
    blocks = p.where(~F.col("parsed.malformed")).select("file_id", F.explode("parsed.blocks").alias("b"))
    known = F.array(*[F.lit(t) for t in ENTITY_TYPES])
    per_block = blocks.select(
        "file_id",
        F.col("b.entity_idx").alias("entity_idx"),
        F.explode(
            F.filter(
                F.array(
                    F.when(~F.col("b.has_id"), F.lit("missing_id")),
                    F.when(F.col("b.has_id") & ~F.array_contains(known, F.col("b.id")), F.lit("unknown_id")),
                    F.when(F.col("b.bad_child"), F.lit("bad_child")),
                ),
                lambda x: x.isNotNull(),
            )
        ).alias("problem"),
    )
    return file_level.unionByName(per_block)


def load_dictionary(files: DataFrame, path: str, entity_type: str) -> DataFrame:
    """Entries of one type from the current upload of ``path``: entry_idx, entry.

    The file is parsed once, here, and the entries are materialised with
    ``checkpoint()``, so later jobs neither parse it again nor depend on the
    file table.  A path with no upload or a malformed current upload raises
    :class:`DictionaryError` before any matching starts.
    """
    etype = check_entity_type(entity_type)
    current = latest_uploads(files.where(F.col("path") == F.lit(path)))
    parsed = parsed_files(current).select("file_id", "parsed").checkpoint()
    status = parsed.select("file_id", "parsed.malformed").collect()
    if not status:
        raise DictionaryError(f"no dictionary uploaded at {path!r}")
    if status[0]["malformed"]:
        raise DictionaryError(f"dictionary {path!r} (file {status[0]['file_id']}) is not well-formed XML")
    entries = flatten_entries(parsed).where(F.col("entity_type") == etype).select("entry_idx", "entry")
    return entries.checkpoint()


def read_dictionary_file(spark: SparkSession, path: str) -> DataFrame:
    """``entity_type, entry_idx, entry`` for every usable entry of the XML file at ``path``.

    A missing file and one that is not well-formed XML raise :class:`DictionaryError`.
    """
    try:
        files = spark.read.text(path, wholetext=True)
    except AnalysisException as error:
        raise DictionaryError(f"no dictionary file at {path!r}") from error
    parsed = parsed_files(files.select(F.lit(0).cast("bigint").alias("file_id"), F.col("value").alias("xml"))).select("file_id", "parsed").checkpoint()
    status = [row[0] for row in parsed.select("parsed.malformed").collect()]
    if not status or any(status):
        raise DictionaryError(f"dictionary file {path!r} is not well-formed XML")
    return flatten_entries(parsed).drop("file_id")


def _escaped(text: str) -> Column:
    """XML text that a parser reads back unchanged: markup and line ends become references."""
    out = F.col(text)
    for plain, reference in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("\r", "&#13;"), ("\n", "&#10;"), ("\t", "&#9;")):
        out = F.replace(out, F.lit(plain), F.lit(reference))
    return out


def write_dictionary_file(entries: DataFrame, path: str) -> None:
    """Write distinct ``entity_type, entry`` pairs as one XML dictionary file, in place of any file at ``path``.

    Entries are sorted by type, so one task writes the file line by line and holds no
    list of them.  Readers see the old file or the new one, never a part.
    """
    spark = entries.sparkSession
    pairs = entries.select("entity_type", "entry").distinct()
    lines = pairs.select("entity_type", F.lit(1).alias("part"), F.concat(F.lit("    <entry>"), _escaped("entry"), F.lit("</entry>")).alias("line"))
    types = pairs.select("entity_type").distinct()
    opened = types.select("entity_type", F.lit(0), F.concat(F.lit('  <entity id="'), "entity_type", F.lit('">')))
    closed = types.select("entity_type", F.lit(2), F.lit("  </entity>"))
    frame = spark.createDataFrame([("", 0, '<?xml version="1.0" encoding="UTF-8"?>'), ("", 1, "<dictionary>"), ("~", 0, "</dictionary>")], lines.schema)
    folder = fresh_dir(spark, "dictionary_file")
    rows = lines.union(opened).union(closed).union(frame)
    rows.repartition(1).sortWithinPartitions("entity_type", "part", "line").select("line").write.text(folder)
    store, root = fs.FileSystem.from_uri(folder)
    written = next(f.path for f in store.get_file_info(fs.FileSelector(root)) if f.base_name.startswith("part-"))
    store.move(written, fs.FileSystem.from_uri(path)[1])
