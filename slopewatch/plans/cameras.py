"""Camera listing pages: pick each camera's last image link and store it under a stable name.

Links are found with built-in regular expressions over each page, after
comments and scripts are removed. Only the final step, resolving a relative
reference against the page URL the way a browser does, uses a vectorized
pandas UDF around the standard-library resolver.
"""

from __future__ import annotations

from html import unescape
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from slopewatch.sources.files import write_files
from slopewatch.sources.tables import read_table

# Suffixes that count as image links (case-sensitive), as a regular expression.
IMAGE_SUFFIX = r"\.(jpg|png|jpeg)$"
# Comments and scripts, whichever starts first; one that never ends hides the rest of the page.
_HIDDEN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script\s*>|\z)"
_VALUE = r"""("[^"]*"|'[^']*'|[^\s"'>]+)"""
# An anchor's first href, after whole attributes of other names.
_HREF = rf"""(?is)<a(?:\s+(?!href\s*=)[^\s=>"']+(?:\s*=\s*{_VALUE})?)*\s+href\s*=\s*{_VALUE}"""


@F.pandas_udf(StringType())
def resolve_url(base: pd.Series, href: pd.Series) -> pd.Series:
    """Resolve ``href``, as written in the page, against ``base`` as a browser does."""
    return pd.Series([None if b is None or h is None else urljoin(b, unescape(h).strip()) for b, h in zip(base, href)])


def image_links(pages: DataFrame) -> DataFrame:
    """Per page: the array of image hrefs in document order, outside comments and scripts."""
    visible = F.regexp_replace(F.col("html"), _HIDDEN, "")
    raw = F.regexp_extract_all(visible, F.lit(_HREF), 2)
    hrefs = F.transform(raw, lambda h: F.regexp_replace(h, r"""^["']|["']$""", ""))
    return pages.select(
        "camera_id", "folder", "url", F.filter(hrefs, lambda h: h.rlike(IMAGE_SUFFIX)).alias("links")
    )


def all_image_links(pages: DataFrame) -> DataFrame:
    """One row per image link of every page, with its position and absolute URL."""
    links = image_links(pages)
    exploded = links.select(
        "camera_id", "url", F.size("links").alias("_n"), F.posexplode("links").alias("pos", "href")
    )
    return exploded.select(
        "camera_id", F.col("pos").cast("int").alias("pos"), "href",
        resolve_url(F.col("url"), F.col("href")).alias("image_url"),
        (F.col("pos") == F.col("_n") - 1).alias("is_last"),
    )


def latest_images(pages: DataFrame, images: DataFrame) -> DataFrame:
    """Per camera with an image link: the last link, its stable name and the landed image content."""
    links = image_links(pages).where(F.size("links") > 0)
    last = links.select(
        "camera_id", "folder", "url", F.element_at("links", -1).alias("href")
    ).select(
        "camera_id",
        resolve_url(F.col("url"), F.col("href")).alias("image_url"),
        F.concat(F.col("folder"), F.lit("/"), F.col("camera_id"), F.regexp_extract("href", IMAGE_SUFFIX, 0)).alias(
            "stored_name"
        ),
    )
    landed = images.select(F.col("url").alias("image_url"), "content")
    return last.join(landed, "image_url", "left").select("camera_id", "image_url", "stored_name", "content")


def store_images(chosen: DataFrame, root: str) -> None:
    """Store each chosen image under ``root/stored_name``, on the file system that ``root`` names."""
    write_files(chosen.where("content is not null"), root, "stored_name", "content")


def q_image_links(spark: SparkSession, root: str) -> DataFrame:
    return all_image_links(read_table(spark, root, "camera_pages"))


def q_latest_images(spark: SparkSession, root: str) -> DataFrame:
    return latest_images(read_table(spark, root, "camera_pages"), read_table(spark, root, "camera_images"))
