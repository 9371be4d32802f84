"""Different spellings of one tag, such as ``New+York``, ``newyork`` and ``new-york``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Escapes that spell one whole UTF-8 character: one to four bytes, none overlong, no surrogates.
ESCAPED_CHARACTER = (
    "%[0-7][0-9A-F]"
    "|%(C[2-9A-F]|D[0-9A-F])%[89AB][0-9A-F]"
    "|%(E0%[AB]|E[1-9A-CEF]%[89AB]|ED%[89])[0-9A-F]%[89AB][0-9A-F]"
    "|%(F0%[9AB]|F[1-3]%[89AB]|F4%8)[0-9A-F](%[89AB][0-9A-F]){2}")


def plain_form(tag: Column) -> Column:
    """``tag`` URL-decoded, in lower case, without spaces, ``-`` and ``_``.

    A tag with a broken escape, or escapes that are no UTF-8, is not decoded.
    """
    broken = F.contains(F.regexp_replace(tag, f"(?i){ESCAPED_CHARACTER}", ""), F.lit("%"))
    decoded = F.when(broken, tag).otherwise(F.try_url_decode(F.when(~broken, tag)))
    return F.translate(F.lower(decoded), " -_", "")


def main_spellings(tags: DataFrame) -> DataFrame:
    """``tag, cnt, main_tag, total_cnt`` per distinct ``tag``: the most used spelling and the uses of all.

    Ties go to the first spelling by bytes.  Uses are counted per spelling
    before spellings meet, so a frequent tag is one row there.
    """
    counts = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("cnt")).withColumn("_plain", plain_form(F.col("tag")))
    same = Window.partitionBy("_plain")
    most = F.min(F.struct((-F.col("cnt")).alias("uses"), "tag")).over(same)
    return counts.select("tag", "cnt", most["tag"].alias("main_tag"), F.sum("cnt").over(same).alias("total_cnt"))
