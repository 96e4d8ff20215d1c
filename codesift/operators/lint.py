"""Lint findings by name resolution over the binding facts, as Spark windows.

Rules: ``syntax_error``, ``undefined_name``, ``star_import`` and ``maybe_from_star`` are errors;
``unused_import``, ``unused_local`` and ``redefined_unused`` are warnings.

Resolution of a name use walks the scopes visible from it, nearest first (class scopes are invisible to
nested functions). In a module or class body that runs immediately, only bindings made before the use count;
a use inside a function runs later and sees the scope's final binding. Finding "the latest binding before
a use" is an as-of lookup: uses and bindings of one ``(file, scope, name)`` are unioned and ordered, and a
running ``last`` gives each use its binding. No use/binding pairs are formed, so a name bound and used
thousands of times in one generated file costs linear, not quadratic, work.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from codesift.functions.columns import round_half_even
from codesift.functions.pyfacts import ASSIGNING_ROLES, IMPLICIT_NAMES

ERROR_RULES = ["syntax_error", "undefined_name", "star_import", "maybe_from_star"]
WARNING_RULES = ["unused_import", "unused_local", "redefined_unused"]

# Bindings that can redefine an unused import or definition.
REBINDING_ROLES = ["import", "def", "overload", "class", "assign", "unpack", "loop", "with", "except", "pattern"]

# Uses and bindings in the files of one task. Those that can matter are sorted; every window holds them once more, about
# 2 kB each in all.
NAMES_PER_TASK = 100_000

FINDING_COLUMNS = ["file_id", "line", "rule", "name", "severity"]


def _events() -> Column:
    """Every binding, and every use once for each scope visible from it (``pos`` 0 is the nearest), as one array."""
    none = F.lit(None)

    def seen_from(use: Column) -> Column:
        return F.transform(use["chain"], lambda c, pos: F.struct(
            c["scope"].alias("scope"), use["name"].alias("name"), use["seq"].alias("seq"), use["line"].alias("line"),
            c["kind"].alias("kind"), pos.alias("pos"), c["deferred"].alias("deferred"), none.cast("string").alias("role"),
            none.cast("string").alias("branch"), none.cast("string").alias("module"),
        ))

    bindings = F.transform("bindings", lambda b: F.struct(
        b["scope"].alias("scope"), b["name"].alias("name"), b["seq"].alias("seq"), b["line"].alias("line"),
        b["kind"].alias("kind"), none.cast("int").alias("pos"), none.cast("boolean").alias("deferred"),
        b["role"].alias("role"), b["branch"].alias("branch"), b["module"].alias("module"),
    ))
    return F.concat(F.flatten(F.transform("uses", seen_from)), F.filter(bindings, lambda b: b["role"] != "annotation"))


def _exclusive(one: Column, other: Column) -> Column:
    """Whether two branches are different arms of one statement: they share its tag, but not the arm."""
    def parts(branch: Column) -> Column:
        return F.filter(F.split(branch, "/"), lambda part: part != "")

    def tags(branch: Column) -> Column:
        return F.transform(parts(branch), lambda part: F.substring_index(part, ":", 1))

    # Most bindings lie in no branch; the arms are compared only where both do.
    return (one != "") & (other != "") & (F.size(F.array_intersect(tags(one), tags(other))) > F.size(F.array_intersect(parts(one), parts(other))))


def _coexist(one: Column, later: Column) -> Column:
    """Whether a later binding of a name leaves the earlier one in place."""
    return (
        _exclusive(one["branch"], later["branch"])
        | F.coalesce(one["module"] != later["module"], F.lit(False))
        | ((one["role"] == "overload") & later["role"].isin("overload", "def"))
    )


def lint_findings(facts: DataFrame) -> DataFrame:
    """One row per finding: ``file_id, line, rule, name, severity``.

    The line is that of the import or definition concerned, or else of the name; of a local's bindings, the last.
    Bindings that leave each other in place form a set: arms of one ``if``, ``try`` or ``match``, overloads, and imports
    of several modules of one package. A use of one is a use of all.

    All steps work within a file. So the name facts are dealt by file once, and every window keeps to that partitioning.
    There are as many tasks as the names need, so ``facts`` should be saved or checkpointed: they are read to count these.
    """
    names = facts.where("ok").select("file_id", "uses", "bindings")
    count = facts.where("ok").agg(F.sum("names")).first()[0] or 0
    dealt = names.repartition(max(ceil(count / NAMES_PER_TASK), 2), "file_id")
    # What holds for a whole file is settled before its events become rows; else each of them would carry all bindings.
    dealt = dealt.select("file_id", F.exists("bindings", lambda b: b["role"] == "star").alias("has_star"), _events().alias("events"))
    events = dealt.select("file_id", "has_star", F.inline("events"))
    key = ["file_id", "scope", "name"]
    is_use = F.col("role").isNull()
    name = Window.partitionBy(*key)
    in_order = name.orderBy("seq")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    # Where does each use find its name? The binding is known by its ``seq``.
    bound = F.when(~is_use, F.col("seq"))
    events = events.withColumn("before", F.last(bound, ignorenulls=True).over(so_far)).withColumn("final", F.max(bound).over(name))
    immediate = F.col("kind").isin("module", "class") & ~F.col("deferred")
    target = F.when(immediate, F.col("before")).when(F.col("deferred"), F.col("final")).otherwise(F.coalesce("before", "final"))
    events = events.withColumn("target", F.when(is_use, target).otherwise(F.col("seq")))
    nearest = F.min(F.when(is_use & F.col("target").isNotNull(), F.col("pos"))).over(Window.partitionBy("file_id", "seq"))
    events = events.withColumn("nearest", nearest).withColumn("hit", F.coalesce(F.col("nearest") == F.col("pos"), F.lit(False)))

    # Which bindings are used, themselves or through their set?
    events = events.withColumn("used", F.max("hit").over(Window.partitionBy(*key, "target"))) \
        .withColumn("name_used", F.max("hit").over(name)) \
        .withColumn("reads_locals", F.max(is_use & (F.col("pos") == 0) & (F.col("name") == "locals")).over(Window.partitionBy("file_id", "scope")))
    events = events.where(~is_use | ((F.col("pos") == 0) & F.col("nearest").isNull()))
    this = F.struct("role", "branch", "module")
    kinds = Window.partitionBy(*key, is_use)
    events = events.withColumn("previous", F.lag(this).over(kinds.orderBy("seq")))
    starts = F.when(is_use | _coexist(F.col("previous"), this), 0).otherwise(1)
    events = events.withColumn("set", F.sum(starts).over(kinds.orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    events = events.withColumn("set_used", F.max("used").over(Window.partitionBy(*key, is_use, "set"))) \
        .withColumn("next", F.min(F.struct("seq", "role", "branch", "module")).over(kinds.orderBy("set").rangeBetween(1, 1))) \
        .withColumn("last_line", F.max_by("line", "seq").over(kinds)) \
        .withColumn("last_assigned", F.max(F.when(F.col("role").isin(sorted(ASSIGNING_ROLES)), F.col("seq"))).over(kinds))

    rebound = F.coalesce(F.col("next.role").isin(REBINDING_ROLES) & ~_coexist(this, F.col("next")), F.lit(False))
    unread = (F.col("kind") == "function") & (F.col("seq") == F.col("last_assigned")) & ~F.col("name_used") & ~F.col("reads_locals")
    rule = (
        F.when(is_use & ~F.col("name").isin(sorted(IMPLICIT_NAMES)), F.when(F.col("has_star"), "maybe_from_star").otherwise("undefined_name"))
        .when(F.col("role") == "star", "star_import")
        .when(F.col("role").isin("import", "def", "class", "overload") & rebound & ~F.col("set_used"), "redefined_unused")
        .when((F.col("role") == "import") & ~rebound & ~F.col("name_used"), "unused_import")
        .when(F.col("role").isin(sorted(ASSIGNING_ROLES)) & unread, "unused_local")
    )
    named = events.withColumn("rule", rule).where(F.col("rule").isNotNull()).select(
        "file_id", F.when(F.col("rule") == "unused_local", F.col("last_line")).otherwise(F.col("line")).alias("line"), "rule", "name"
    )
    syntax = facts.where(~F.col("ok")).select(
        "file_id", F.col("error_line").alias("line"), F.lit("syntax_error").alias("rule"), F.lit(None).cast("string").alias("name")
    )
    severity = F.when(F.col("rule").isin(ERROR_RULES), "error").otherwise("warning")
    return named.unionByName(syntax).withColumn("severity", severity).select(*FINDING_COLUMNS)


def lint_counts(facts: DataFrame, findings: DataFrame | None = None, loc=None) -> DataFrame:
    """Per-file error and warning counts and findings per line, clean files included with zeros.

    ``loc`` defaults to the physical line count of parseable files and 1 otherwise.
    """
    if findings is None:
        findings = lint_findings(facts)
    per_file = findings.groupBy("file_id").agg(
        F.count_if(F.col("severity") == "error").alias("lint_errors"),
        F.count_if(F.col("severity") == "warning").alias("lint_warnings"),
    )
    if loc is None:
        loc = F.when(F.col("ok"), F.col("loc_text")).otherwise(F.lit(1))
    files = facts.select("file_id", loc.cast("bigint").alias("_loc"))
    out = files.join(per_file, "file_id", "left").select(
        "file_id",
        F.coalesce("lint_errors", F.lit(0)).cast("bigint").alias("lint_errors"),
        F.coalesce("lint_warnings", F.lit(0)).cast("bigint").alias("lint_warnings"),
        "_loc",
    )
    total = F.col("lint_errors") + F.col("lint_warnings")
    return out.select(
        "file_id", "lint_errors", "lint_warnings", total.alias("lint_total"),
        round_half_even(total / F.greatest(F.col("_loc"), F.lit(1)), 4).alias("lint_per_loc"),
    )


def lint_by_rule(findings: DataFrame) -> DataFrame:
    """Findings and distinct files per rule, most frequent first."""
    return (
        findings.groupBy("rule", "severity")
        .agg(F.count("*").alias("findings"), F.count_distinct("file_id").alias("files"))
        .orderBy(F.col("findings").desc(), F.col("rule"))
    )


def counts_within(findings: DataFrame, spans: DataFrame) -> DataFrame:
    """``file_id, span, lint_errors, lint_warnings``: findings from the ``first`` to the ``last`` line of each span.

    Spans may nest. Findings and both ends of the spans are put in the order of their lines; running totals at the
    two ends give the count of a span, so no span is paired with a finding.
    """
    def is_of(severity: str):
        return (F.col("severity") == severity).cast("int")

    marks = findings.select(
        "file_id", "line", F.lit(1).alias("at"), is_of("error").alias("errors"), is_of("warning").alias("warnings"),
        F.lit(None).cast(spans.schema["span"].dataType).alias("span"), F.lit(0).alias("sign"),
    )
    for line, at, sign in (("first", 0, -1), ("last", 2, 1)):
        none = F.lit(0)
        marks = marks.unionByName(spans.select(
            "file_id", F.col(line).alias("line"), F.lit(at).alias("at"), none.alias("errors"),
            none.alias("warnings"), "span", F.lit(sign).alias("sign"),
        ))
    so_far = Window.partitionBy("file_id").orderBy("line", "at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = marks.select("file_id", "span", "sign", *[F.sum(name).over(so_far).alias(name) for name in ("errors", "warnings")])
    return totals.where(F.col("span").isNotNull()).groupBy("file_id", "span").agg(
        F.sum(F.col("sign") * F.col("errors")).alias("lint_errors"),
        F.sum(F.col("sign") * F.col("warnings")).alias("lint_warnings"),
    )
