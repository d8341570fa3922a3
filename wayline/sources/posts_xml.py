"""Posts as an XML dump of ``<row .../>`` elements with attribute columns.

The dump has one ``row`` element per post with attributes ``Id``,
``PostTypeId``, ``CreationDate``, ``Score``, ``Title`` and ``Tags``; a null
value is an absent attribute. Both directions use Spark's XML source, so
files are split and parsed in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Post column -> XML attribute name.
POST_ATTRIBUTES = {
    "id": "Id",
    "post_type_id": "PostTypeId",
    "creation_date": "CreationDate",
    "score": "Score",
    "title": "Title",
    "tags": "Tags",
}
POST_TYPES = {"id": "bigint", "post_type_id": "int", "creation_date": "timestamp", "score": "int", "title": "string", "tags": "string"}
#: Creation dates are written in ISO form with microseconds, in UTC.
CREATION_DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_XML_OPTIONS = {"rowTag": "row", "attributePrefix": "_", "ignoreSurroundingSpaces": "false", "nullValue": None}


def write_posts_xml(posts: DataFrame, path: str) -> None:
    """Write ``posts`` as XML row elements under the folder ``path``."""
    cols = []
    for col, attr in POST_ATTRIBUTES.items():
        value = F.date_format(col, CREATION_DATE_FORMAT) if col == "creation_date" else F.col(col).cast("string")
        cols.append(value.alias(f"_{attr}"))
    (
        posts.select(*cols).write.format("xml").option("rootTag", "posts").option("rowTag", "row")
        .option("attributePrefix", "_").mode("errorifexists").save(path)
    )


def read_posts_xml(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read an XML dump of posts into typed columns; absent attributes are null."""
    wanted = columns or list(POST_ATTRIBUTES)
    schema = ", ".join(f"_{POST_ATTRIBUTES[c]} STRING" for c in wanted)
    raw = (
        spark.read.format("xml").option("rowTag", "row").option("attributePrefix", "_")
        .option("ignoreSurroundingSpaces", "false").schema(schema).load(path)
    )
    typed = []
    for c in wanted:
        attr = F.col(f"_{POST_ATTRIBUTES[c]}")
        if c == "creation_date":
            typed.append(F.to_timestamp(attr, CREATION_DATE_FORMAT).alias(c))
        else:
            typed.append(attr.cast(POST_TYPES[c]).alias(c))
    return raw.select(*typed)
