"""Routing of reports to recipients.

Routing is a theta join: a rule matches when its regular expression
matches a prefix of the sprint name.  The rule table is small and does not
grow with the data; it is broadcast only after a bounded count proves it
small.  Beyond that bound the sprint list is broadcast instead, and when
both are large the rules are tried in order, one bounded slice at a time, on
the sprints that no earlier rule matched.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprintscope.operators.sizing import row_count_at_most
from sprintscope.session import materialize

MAX_BROADCAST_ROWS = 100_000


def route_by_pattern(sprints: DataFrame, rules: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """First rule (by rule_order, then pattern) whose pattern matches the start of
    each sprint name; recipients as stored, ``[]`` when null or unmatched."""
    anchored = F.concat(F.lit("^(?:"), F.col("pattern"), F.lit(")"))
    r = rules.select(
        F.col("rule_order"), F.col("pattern"),
        F.coalesce(F.col("recipients"), F.array().cast("array<string>")).alias("recipients"),
        anchored.alias("_anchored"),
    )
    s = sprints.select("sprint_name")
    if row_count_at_most(r, max_broadcast_rows):
        return _first_match(s, F.broadcast(r))
    if row_count_at_most(s, max_broadcast_rows):
        return _first_match(F.broadcast(s), r)
    place = F.row_number().over(Window.orderBy("rule_order", "pattern")) - 1
    ordered = materialize(r.withColumn("_slice", F.floor(place / max_broadcast_rows)))
    found, waiting = None, s.distinct()
    for k in range(ordered.agg(F.max("_slice")).first()[0] + 1):
        tried = materialize(_first_match(waiting, F.broadcast(ordered.filter(F.col("_slice") == k).drop("_slice"))))
        hit = tried.filter(F.col("rule_order").isNotNull())
        found = hit if found is None else found.unionByName(hit)
        unmatched = tried.filter(F.col("rule_order").isNull())
        waiting = unmatched.select("sprint_name")
    return found.unionByName(unmatched)


def _first_match(sprints: DataFrame, rules: DataFrame) -> DataFrame:
    matched = sprints.join(rules, F.expr("sprint_name RLIKE _anchored"), "left")
    first = F.min(
        F.when(F.col("rule_order").isNotNull(),
               F.struct(F.col("rule_order"), F.col("pattern"), F.col("recipients")))
    )
    return matched.groupBy("sprint_name").agg(first.alias("_rule")).select(
        "sprint_name",
        F.col("_rule.rule_order").alias("rule_order"),
        F.coalesce(F.col("_rule.recipients"), F.array().cast("array<string>")).alias("recipients"),
    )


def flatten_addresses(values) -> list[str]:
    """Flatten a possibly nested list of addresses in order, dropping nulls."""
    out: list[str] = []
    if values is None:
        return out
    if isinstance(values, str):
        return [values]
    for item in values:
        if isinstance(item, (list, tuple)):
            out.extend(flatten_addresses(item))
        elif item is not None:
            out.append(item)
    return out


def contact_addresses(contacts: DataFrame) -> DataFrame:
    """Per manager (exact text): sorted distinct non-null addresses."""
    return (
        contacts.filter(F.col("manager_email").isNotNull())
        .groupBy("manager")
        .agg(F.array_sort(F.collect_set("manager_email")).alias("contact_recipients"))
    )


def resolve_recipients(
    subjects: DataFrame,
    routes: DataFrame,
    contacts: DataFrame,
    override: Iterable | None = None,
    default_address: str | None = None,
    drop_empty: bool = True,
) -> DataFrame:
    """Final recipients per subject (``report_kind``, ``report_key``, ``manager``, ``sprint_name``).

    A non-empty override wins for every subject.  Otherwise sprint subjects
    take the routed list and manager subjects their contact addresses, or
    the default address when there are none.  Null elements are dropped;
    subjects left with no recipient are dropped unless ``drop_empty`` is false.
    """
    forced = flatten_addresses(override)
    empty = F.array().cast("array<string>")
    if forced:
        listed = F.array(*[F.lit(a) for a in forced])
        out = subjects.withColumn("recipients", listed)
    else:
        default = F.array(F.lit(default_address)) if default_address is not None else empty
        out = (
            subjects.join(routes.select("sprint_name", F.col("recipients").alias("routed")), "sprint_name", "left")
            .join(contact_addresses(contacts), "manager", "left")
            .withColumn(
                "recipients",
                F.when(F.col("report_kind") == "sprint", F.coalesce(F.col("routed"), empty)).otherwise(
                    F.coalesce(F.col("contact_recipients"), default)
                ),
            )
        )
    out = out.withColumn("recipients", F.filter(F.col("recipients"), lambda x: x.isNotNull()))
    if drop_empty:
        out = out.filter(F.size("recipients") > 0)
    return out
