"""User-defined indicators stored as SQL.

Two tables hold indicator logic as Spark SQL text:

* templates (``indicator_queries``): ``indicator_id, admin_level, sql``; the
  text has one slot ``{0}`` that becomes ``, <collection table>.adm1`` for the
  sub-national level and nothing for the national level;
* derived-table definitions (``indicator_defs``): ``indicator_id, source,
  qry_name, sql_statement``; internal definitions become session views named
  ``ind_<id>_<qry_name>`` that later jobs read like tables.

Stored text is run only as a query: it is wrapped as ``SELECT * FROM (...)``,
so a statement that changes tables (or several statements) fails to parse.
This protects against accidents only; definition tables must be trusted.
Definition tables are small metadata and are the only rows brought to the
driver.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions import is_blank

SLOT = "{0}"
VIEW_NAME = re.compile(r"^ind_(\d+)_")
# Quoted text, comments, and anything else, one character at a time.
_SQL_PART = re.compile(r"""'(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | `[^`]*` | (?P<skip> --[^\n]* | /\*.*?\*/ | [\s;] ) | .""",
                       re.VERBOSE | re.DOTALL)


class DefinitionError(ValueError):
    """A stored definition is missing, ambiguous or returns the wrong columns."""


def clean_sql(text: str) -> str:
    """Cut what follows the last statement: semicolons, white space and comments."""
    end = 0
    for part in _SQL_PART.finditer(text):
        if part["skip"] is None:
            end = part.end()
    return text[:end]


def run_stored_sql(spark: SparkSession, text: str) -> DataFrame:
    """Run stored text as a query only."""
    body = clean_sql(text)
    if not body:
        raise DefinitionError("stored SQL is empty")
    return spark.sql(f"SELECT * FROM (\n{body}\n) AS stored_query")


def fill_slot(text: str, level: str, collection_table: str = "extent_values") -> str:
    """Fill the template slot for a level: the region column, or nothing."""
    return text.replace(SLOT, f", {collection_table}.adm1" if level == "subnat" else "")


def template_candidates(queries: DataFrame, indicator_id: int, level: str) -> DataFrame:
    """Usable templates of an id for a level (its own level or NULL)."""
    return queries.where(
        (F.col("indicator_id") == indicator_id)
        & (F.col("admin_level").isNull() | (F.col("admin_level") == level))
        & ~is_blank("sql"))


def select_templates(queries: DataFrame, indicator_id: int,
                     levels: Iterable[str]) -> dict[str, str]:
    """The one usable template of an id at each level, read in one pass over
    the definitions; none or several at a level is an error."""
    levels = list(levels)
    served = F.col("admin_level").isNull() | F.col("admin_level").isin(levels)
    rows = (queries.where((F.col("indicator_id") == indicator_id) & served & ~is_blank("sql"))
            .select("admin_level", "sql").collect())
    chosen = {}
    for level in levels:
        found = [r["sql"] for r in rows if r["admin_level"] is None or r["admin_level"] == level]
        if len(found) != 1:
            what = "no usable definition" if not found else "several usable definitions"
            raise DefinitionError(f"indicator {indicator_id} at level {level!r} has {what}")
        chosen[level] = found[0]
    return chosen


def select_template(queries: DataFrame, indicator_id: int, level: str) -> str:
    """The one usable template of an id at a level; none or several is an error."""
    return select_templates(queries, indicator_id, [level])[level]


def check_result_columns(result: DataFrame, level: str, yearly: bool) -> DataFrame:
    """Fail unless a template result has the columns its level and grain need."""
    required = ["iso", "thresh2", "boundary_name", "value", "indicator_id"]
    if level == "subnat":
        required.append("adm1")
    if yearly:
        required.append("year")
    present = {c.lower() for c in result.columns}
    missing = [c for c in required if c not in present]
    if missing:
        raise DefinitionError(f"stored query lacks columns {missing}")
    return result.select(*required)


def run_template(spark: SparkSession, queries: DataFrame, indicator_id: int, level: str,
                 yearly: bool = False, text: str | None = None) -> DataFrame:
    """Look up (unless ``text`` is given), fill and run a template; returns
    the checked result columns."""
    if text is None:
        text = select_template(queries, indicator_id, level)
    table = "year_values" if yearly else "extent_values"
    return check_result_columns(run_stored_sql(spark, fill_slot(text, level, table)),
                                level, yearly)


# Derived tables -----------------------------------------------------------------

def internal_definitions(defs: DataFrame) -> DataFrame:
    """Definitions that become derived tables, with their view names.

    Only ``source`` exactly ``internal`` counts, and the SQL must be neither
    NULL nor blank.
    """
    return (defs.where((F.col("source") == "internal") & ~is_blank("sql_statement"))
            .select(F.concat(F.lit("ind_"), F.col("indicator_id").cast("string"), F.lit("_"),
                             F.col("qry_name")).alias("view_name"),
                    F.col("indicator_id").cast("int"), "qry_name", "sql_statement"))


def drop_definition_views(spark: SparkSession) -> list[str]:
    """Drop derived-table views left in the session by an earlier run."""
    dropped = []
    for table in spark.catalog.listTables():
        if table.isTemporary and VIEW_NAME.match(table.name):
            spark.catalog.dropTempView(table.name)
            dropped.append(table.name)
    return dropped


def register_in_order(spark: SparkSession, texts: Mapping[str, str], wanted: Iterable[str],
                      provide: Callable[[str], bool] = lambda name: False) -> list[str]:
    """Register the ``wanted`` definitions and all that they read, each after what it reads.

    Spark's own analysis tells which table a definition lacks: another definition is then
    registered first, and any other name is offered to ``provide``, which makes the table and
    returns True, or returns False.  A name nobody knows, and definitions that read each
    other, are errors; views registered until then are dropped again.  Nothing is computed
    here.  Returns the names in the order registered.
    """
    named = {name.lower(): name for name in texts}
    done: list[str] = []

    def register(name: str, readers: tuple[str, ...]) -> None:
        if name in readers:
            raise DefinitionError("definitions read each other: " + " -> ".join([*readers[readers.index(name):], name]))
        while name not in done:
            try:
                run_stored_sql(spark, texts[name]).createOrReplaceTempView(name)
                done.append(name)
            except AnalysisException as exc:
                if exc.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
                    raise
                lacking = exc.getMessageParameters()["relationName"].replace("`", "")
                if lacking.lower() in named:
                    register(named[lacking.lower()], (*readers, name))
                elif not provide(lacking):
                    raise DefinitionError(f"{name} reads {lacking}, which is neither a table nor a definition") from exc

    try:
        for name in wanted:
            if name.lower() not in named:
                raise DefinitionError(f"{name} is not a definition")
            register(named[name.lower()], ())
    except Exception:
        for name in done:
            spark.catalog.dropTempView(name)
        raise
    return done


def register_definition_views(spark: SparkSession, defs: DataFrame) -> DataFrame:
    """Register each internal definition as a session view, whatever order they are listed
    in; returns ``view_name, indicator_id, qry_name`` per view."""
    listing = internal_definitions(defs)
    texts = {row["view_name"]: row["sql_statement"] for row in listing.collect()}
    drop_definition_views(spark)
    register_in_order(spark, texts, texts)
    return listing.drop("sql_statement")


def definition_views(spark: SparkSession) -> list[tuple[str, int]]:
    """Registered derived tables as ``(name, indicator_id)``, by exact name form."""
    found = []
    for table in spark.catalog.listTables():
        m = VIEW_NAME.match(table.name)
        if table.isTemporary and m:
            found.append((table.name, int(m.group(1))))
    return sorted(found)


# Level test views -----------------------------------------------------------------

def level_view_name(indicator_id: int, admin_level: str | None) -> str:
    """Name of a level test view (``None`` stands for a NULL level)."""
    return f"qry_ind{indicator_id}_{admin_level if admin_level is not None else 'None'}_test"


def register_level_views(spark: SparkSession, queries: DataFrame) -> list[tuple]:
    """Register every runnable template as written (slot unfilled) per level.

    Returns ``(view_name, indicator_id, admin_level, status)`` for every row;
    a row whose SQL is blank or does not analyze is ``invalid`` and registers
    nothing.  A later row with the same name replaces the earlier view.
    """
    out = []
    for row in queries.select("indicator_id", "admin_level", "sql").collect():
        name = level_view_name(row["indicator_id"], row["admin_level"])
        text = row["sql"]
        status = "invalid"
        if text is not None and text.strip():
            try:
                run_stored_sql(spark, text).createOrReplaceTempView(name)
                status = "defined"
            except (AnalysisException, DefinitionError):  # parse errors included
                status = "invalid"
        out.append((name, row["indicator_id"], row["admin_level"], status))
    return out


def template_definitions_check(queries: DataFrame, levels=("nat", "subnat")) -> DataFrame:
    """Per template id and level: candidates, usable ones and a status.

    Each template row serves its own level, or every level when its level is
    NULL; level names compare exactly.
    """
    level_arr = F.array(*[F.lit(lv) for lv in levels])
    served = queries.select(
        "indicator_id",
        F.explode(F.when(F.col("admin_level").isNull(), level_arr)
                  .otherwise(F.array(F.col("admin_level")))).alias("admin_level"),
        (~is_blank("sql")).cast("int").alias("usable"))
    counts = (served.where(F.col("admin_level").isin(*levels))
              .groupBy("indicator_id", "admin_level")
              .agg(F.count(F.lit(1)).alias("n_candidates"), F.sum("usable").alias("n_usable")))
    ids = queries.select("indicator_id").distinct().select(
        "indicator_id", F.explode(level_arr).alias("admin_level"))
    joined = ids.join(counts, ["indicator_id", "admin_level"], "left")
    n_c = F.coalesce(F.col("n_candidates"), F.lit(0)).cast("bigint")
    n_u = F.coalesce(F.col("n_usable"), F.lit(0)).cast("bigint")
    status = (F.when(n_u == 1, "ok").when(n_u > 1, "ambiguous")
              .when(n_c > 0, "empty").otherwise("missing"))
    return joined.select(F.col("indicator_id").cast("int"), "admin_level",
                         n_c.alias("n_candidates"), n_u.alias("n_usable"), status.alias("status"))
