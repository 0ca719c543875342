"""Turning raw model replies into commentary.

A successful reply (status 200 or 201) carries its text at
``response.answer`` of a JSON body; anything else becomes the fallback
text.  The commentary is the stripped content of the first
``<html_output>`` pair, or the whole answer when there is no such pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprintscope.config import FALLBACK_ANSWER
from sprintscope.functions.text import strip_unicode

OPEN_TAG = "<html_output>"
CLOSE_TAG = "</html_output>"
ANSWERED = (200, 201)


def answer_text(status_code, body) -> Column:
    status, text = F.col(status_code) if isinstance(status_code, str) else status_code, (
        F.col(body) if isinstance(body, str) else body
    )
    # The parser ignores what follows a value.  A body that is sound both as a
    # member of an object and as an element of a list is one value and no more.
    member = F.try_parse_json(F.concat(F.lit('{"body":'), text, F.lit("}")))
    element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    is_json = member.isNotNull() & element.isNotNull()
    ok = status.isin(*ANSWERED)
    return (
        F.when(ok & is_json, F.coalesce(F.get_json_object(text, "$.response.answer"), F.lit("")))
        .otherwise(F.lit(FALLBACK_ANSWER))
    )


def extract_tagged(answer) -> Column:
    """Content of the first ``<html_output>...</html_output>`` pair, stripped; else ``answer``."""
    a = F.col(answer) if isinstance(answer, str) else answer
    pattern = r"(?s)<html_output>(.*?)</html_output>"
    return F.when(a.rlike(pattern), strip_unicode(F.regexp_extract(a, pattern, 1))).otherwise(a)


def extract_replies(replies: DataFrame) -> DataFrame:
    """One row per reply: the answer text and the extracted commentary."""
    return replies.select(
        "reply_id",
        answer_text("status_code", "body").alias("answer"),
    ).withColumn("commentary", extract_tagged("answer"))


def insight_answers(replies: DataFrame) -> DataFrame:
    """The last reply per report (latest request, ties to the larger id), as text."""
    w = Window.partitionBy("report_kind", "report_key").orderBy(
        F.col("requested_at").desc_nulls_last(), F.col("reply_id").desc_nulls_last()
    )
    last = replies.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    return last.select(
        "report_kind", "report_key", "reply_id", "status_code",
        answer_text("status_code", "body").alias("answer"),
    ).withColumn("commentary", extract_tagged("answer"))
