"""Fetched listing pages to records.

A kindergarten listing page is one table whose cells carry element ids
``GridView1_{field}_{i}``; the i-th text of every field belongs to listing
row i. One regular expression in the JVM cuts out the elements, so that only
these short pieces go to Python, where the text is taken out of inner tags.
"""

from __future__ import annotations

import html
import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Element-id field names of the listing, in record order, with output names.
LISTING_FIELDS = [
    ("lblSchName", "name"), ("lblCity", "county"), ("lblPub", "types"), ("hlAddr", "address"),
    ("lblTel", "tel"), ("hlUrl", "web_url"), ("lblGenStd", "quota"), ("lblCoopCom", "free_5"),
    ("lblStdPub", "quasi_public"), ("lblChildSvc", "after_school"),
]
ID_PREFIX = "GridView1"
TAG = re.compile(r"<(/?)([a-zA-Z][\w-]*)[^>]*?(/?)>")
VOID_TAGS = {"br", "hr", "img", "input", "wbr"}


def element_text(piece: str) -> str:
    """Text of the element that ``piece`` begins with, without inner tags and with character references decoded."""
    text, at, depth = [], 0, 0
    for tag in TAG.finditer(piece):
        text.append(piece[at:tag.start()])
        at = tag.end()
        closing, name, empty = tag.groups()
        if name.lower() not in VOID_TAGS and not empty:
            depth += -1 if closing else 1
        if depth <= 0:
            break
    else:
        text.append(piece[at:])
    return html.unescape("".join(text))


def field_texts(page: Column | str, fields: Sequence[str], prefix: str = ID_PREFIX) -> Column:
    """For each of ``fields`` the texts of the elements with ids ``{prefix}_{field}_{n}``, in page order.

    An element reaches up to the next one with such an id, or to the table's end.
    """
    mark = rf'<\w[^<>]*\bid="{prefix}_(?:{"|".join(fields)})_\d+"'
    pieces = F.regexp_extract_all(page, F.lit(rf"(?s){mark}.*?(?={mark}|</table|\z)"), 0)
    name = re.compile(rf'\bid="{prefix}_(\w+)_\d+"')

    @F.pandas_udf("array<array<string>>")
    def texts(pages: pd.Series) -> pd.Series:
        found = []
        for elements in pages:
            by_field = {f: [] for f in fields}
            for element in elements if elements is not None else ():
                by_field[name.search(element).group(1)].append(element_text(element))
            found.append(list(by_field.values()))
        return pd.Series(found)

    return texts(pieces)


def extract_records(pages: DataFrame, fields: Sequence[tuple[str, str]] = LISTING_FIELDS) -> tuple[DataFrame, DataFrame]:
    """Records of each url's latest page, and the pages quarantined for unequal field counts.

    ``pages`` has ``page_id``, ``url``, ``fetched_at`` and ``html``; of equally
    late pages the larger id counts. Returns ``(records, quarantined)``;
    records carry ``row_idx`` (0-based). Only extracted texts are shuffled,
    never whole pages.
    """
    found = pages.select("page_id", "url", "fetched_at", field_texts("html", [f for f, _ in fields]).alias("texts"))
    latest = (found.groupBy("url").agg(F.max_by(F.struct("page_id", "texts"), F.struct("fetched_at", "page_id")).alias("p"))
              .select("p.page_id", "p.texts").withColumn("_sizes", F.transform("texts", F.size)))
    equal = F.size(F.array_distinct("_sizes")) == 1
    bad = latest.filter(~equal).select("page_id", F.lit("unequal field counts").alias("reason"),
                                       F.array_join(F.col("_sizes").cast("array<string>"), ",").alias("detail"))
    zipped = F.arrays_zip(*[F.col("texts")[i].alias(out) for i, (_, out) in enumerate(fields)])
    records = (latest.filter(equal).select("page_id", F.posexplode(zipped).alias("row_idx", "r"))
               .select("page_id", F.col("row_idx").cast("int"), *[F.col("r")[out].alias(out) for _, out in fields]))
    return records, bad
