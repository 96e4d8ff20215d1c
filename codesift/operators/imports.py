"""Imports between modules, and the groups of modules that import each other in circles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codesift.functions.outline import IMPORTS, imports, with_outline
from codesift.sources.tables import saved


def _absolute(level: Column, written: Column) -> Column:
    """The full name of a module ``written`` after ``level`` dots; null where the dots lead out of the package."""
    parts = F.split("module", r"\.")
    depth = F.size(parts) - F.when(F.col("is_package"), 0).otherwise(1) - (level - 1)
    base = F.when(depth > 0, F.array_join(F.slice(parts, 1, F.greatest(depth, F.lit(1))), "."))
    return F.when(level == 0, written).when(base.isNotNull(), F.concat_ws(".", base, written))


def module_imports(modules: DataFrame) -> DataFrame:
    """``importer, imported``: the distinct imports between different modules of the table (``module, is_package, code``).

    ``from a import b`` imports module ``a.b`` if there is one, and else ``a``.
    """
    found = with_outline(modules.select("module", "is_package", "code"), imports, IMPORTS)
    named = found.select("module", "is_package", F.explode("found").alias("i")).select(
        F.col("module").alias("importer"), _absolute(F.col("i.level"), F.col("i.module")).alias("base"), F.col("i.name").alias("name")
    ).distinct()
    inner = F.when(F.col("name") != "*", F.concat_ws(".", "base", "name"))
    known = modules.select("module").distinct()
    named = named.where("base is not null").withColumn("inner", inner)
    named = named.join(known.select(F.col("module").alias("inner"), F.lit(True).alias("is_module")), "inner", "left")
    target = F.when(F.col("is_module"), F.col("inner")).otherwise(F.col("base"))
    return named.select("importer", target.alias("imported")).where("importer <> imported").distinct().join(
        known.select(F.col("module").alias("imported")), "imported", "left_semi"
    ).select("importer", "imported")


def _reach(links: DataFrame, turn: int) -> DataFrame:
    """For each module the least module that reaches it (``source``) and the least that it reaches (``sink``).

    Modules are compared by a hash that differs between turns. Labels move one import further in each step.
    """
    def label(name: str) -> Column:
        return F.struct(F.xxhash64(F.lit(turn), name).alias("order"), F.col(name).alias("module"))

    ends = links.select(F.explode(F.array("importer", "imported")).alias("module")).distinct()
    labels = ends.select("module", label("module").alias("source"), label("module").alias("sink"))
    labels = saved(labels, "import-labels")
    while True:
        none = F.lit(None).cast(labels.schema["sink"].dataType)
        onward = links.join(labels, links.importer == labels.module).select(F.col("imported").alias("module"), "source", none.alias("sink"))
        back = links.join(labels, links.imported == labels.module).select(F.col("importer").alias("module"), none.alias("source"), "sink")
        own = labels.select("module", "source", "sink", F.struct("source", "sink").alias("old"))
        moved = own.unionByName(onward, allowMissingColumns=True).unionByName(back, allowMissingColumns=True)
        moved = moved.groupBy("module").agg(F.min("source").alias("source"), F.min("sink").alias("sink"), F.max("old").alias("old"))
        moved = saved(moved.withColumn("changed", F.struct("source", "sink") != F.col("old")).drop("old"), "import-labels")
        labels = moved.drop("changed")
        if moved.where("changed").isEmpty():
            return labels


def import_cycles(links: DataFrame) -> DataFrame:
    """Each module of a cycle with its ``cycle`` (the first name in it), ``cycle_size`` and ``imports_in_cycle``.

    Two modules are in one cycle if each reaches the other. A module whose least source is also its least sink is in that
    one's cycle. Imports between modules that differ in either lie in no cycle and are dropped, and the rest is labelled
    again in another order, which takes few turns. Steps within a turn grow with the longest chain of imports.
    """
    spark = links.sparkSession
    members = spark.createDataFrame([], "module string, root string")
    # Tables are saved, not checkpointed: a checkpoint hands on all that the planner concluded before, which grows with each turn.
    links = rest = saved(links, "imports")
    turn = 0
    while not rest.isEmpty():
        labels = _reach(rest, turn).withColumn("done", F.expr("source.module = sink.module"))
        members = saved(members.union(labels.where("done").select("module", "source.module")), "cycle-members")
        for end in ("importer", "imported"):
            side = labels.where("not done").select(F.col("module").alias(end), F.struct("source", "sink").alias(f"of_{end}"))
            rest = rest.join(side, end)
        rest = saved(rest.where("of_importer = of_imported").select("importer", "imported"), "imports")
        turn += 1
    cycles = members.groupBy("root").agg(F.min("module").alias("cycle"), F.count("*").alias("cycle_size")).where("cycle_size > 1")
    members = members.join(cycles, "root").select("module", "cycle", "cycle_size")
    members = saved(members, "cycle-members")
    within = links.join(members.select(F.col("module").alias("importer"), F.col("cycle").alias("of_importer")), "importer").join(
        members.select(F.col("module").alias("imported"), F.col("cycle").alias("of_imported")), "imported"
    ).where("of_importer = of_imported")
    counts = within.groupBy(F.col("importer").alias("module")).agg(F.count("*").alias("imports_in_cycle"))
    return members.join(counts, "module").select("module", "cycle", "cycle_size", "imports_in_cycle")
