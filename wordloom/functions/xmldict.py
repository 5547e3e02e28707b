"""Parsing of one uploaded dictionary file.

A dictionary file is ``<dictionary>`` holding ``<entity id="TYPE">`` blocks of
``<entry>`` elements.  Parsing is inherently per file, so it runs as a small
Python helper on one file per call; everything after it (flattening,
numbering, filtering, matching) is Spark.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK = T.StructType(
    [
        T.StructField("entity_idx", T.IntegerType()),
        T.StructField("id", T.StringType()),
        T.StructField("has_id", T.BooleanType()),
        T.StructField("bad_child", T.BooleanType()),
        T.StructField("entries", T.ArrayType(T.StringType())),
    ]
)

PARSED = T.StructType(
    [
        T.StructField("malformed", T.BooleanType()),
        T.StructField("is_dictionary", T.BooleanType()),
        T.StructField("blocks", T.ArrayType(BLOCK)),
    ]
)


def parse_dictionary_xml(xml: str | None) -> dict:
    """Blocks of one file, in document order.

    ``entries`` hold the full text of each ``<entry>`` child with escapes
    decoded and surrounding white space removed; empty ones are dropped.
    A file that is not well-formed XML is reported as malformed with no
    blocks.
    """
    if xml is None:
        return {"malformed": True, "is_dictionary": False, "blocks": []}
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return {"malformed": True, "is_dictionary": False, "blocks": []}
    blocks = []
    if root.tag == "dictionary":
        for i, block in enumerate(child for child in root if child.tag == "entity"):
            entries = []
            bad_child = False
            for child in block:
                if child.tag != "entry":
                    bad_child = True
                    continue
                text = "".join(child.itertext()).strip()
                if text:
                    entries.append(text)
            block_id = block.get("id")
            blocks.append(
                {"entity_idx": i, "id": block_id, "has_id": block_id is not None, "bad_child": bad_child, "entries": entries}
            )
    return {"malformed": False, "is_dictionary": root.tag == "dictionary", "blocks": blocks}


def _parse(xml):
    return parse_dictionary_xml(xml)


# Wrapped without type hints: hints would make Spark look for an Arrow UDF.
parse_dictionary = F.udf(_parse, PARSED)
