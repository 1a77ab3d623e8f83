"""Key-by-key comparison of two tables.

A rule map names every column of both tables once: exactly one ``KEY``, and
for the others ``EXACT`` (equal values), ``numeric(tol)`` (absolute difference
at most ``tol``) or ``INFO`` (carried, not compared). Both tables are matched
by a full outer join on the key; null keys never match, so rows with a null key
are set aside before the join (they would otherwise all meet in one shuffle
partition) and added back, each on its own.

Results:

* wide – one row per key of either side: the key, each compared column of the
  left then the right side, the side label, one difference text per compared
  column and a summary;
* long – both tables stacked with their source name and the summary of their
  key, sorted by key (nulls first) then source.

Both come from the same joined frame, so computing both costs one join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgermatch.errors import RuleError, SchemaMismatchError
from ledgermatch.functions.numbers import number_text


@dataclass(frozen=True)
class Rule:
    kind: str
    tol: float = 0.0


KEY = Rule("key")
EXACT = Rule("exact")
INFO = Rule("info")


def numeric(tol: float) -> Rule:
    """Numbers equal within an absolute tolerance (inclusive)."""
    return Rule("numeric", float(tol))


def plain_text(x: float) -> str:
    """Shortest decimal text of a float with a fractional digit and no exponent."""
    text = format(Decimal(repr(float(x))), "f")
    return text if "." in text else text + ".0"


def value_text(c: Column, dtype: T.DataType) -> Column:
    """Text of a value inside a difference message."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return number_text(c.cast("double"))
    return c.cast("string")


class Comparison:
    """A checked comparison of two tables under a rule map.

    The checks run while the plan is built: exactly one key, every other rule
    of a known kind, both tables holding exactly the ruled columns.
    """

    def __init__(self, left: DataFrame, right: DataFrame, rules: Sequence[tuple[str, Rule]],
                 names: tuple[str, str] = ("left", "right")):
        rules = list(rules)
        keys = [n for n, r in rules if r.kind == "key"]
        if len(keys) != 1:
            raise RuleError(f"exactly one key rule is required, got {keys}")
        for n, r in rules:
            if r.kind not in ("key", "exact", "numeric", "info"):
                raise RuleError(f"unknown rule {r.kind!r} for {n!r}")
        names_set = {n for n, _ in rules}
        if len(names_set) != len(rules):
            raise RuleError("a column is ruled twice")
        for side, df in (("left", left), ("right", right)):
            if set(df.columns) != names_set:
                raise SchemaMismatchError(
                    f"{side} columns {sorted(df.columns)} differ from the ruled columns {sorted(names_set)}")
        if names[0] == names[1]:
            raise RuleError("the two sides need different names")
        self.left, self.right = left, right
        self.rules = rules
        self.key = keys[0]
        self.names = names
        self.compared = [(n, r) for n, r in rules if r.kind in ("exact", "numeric")]
        self.columns = list(left.columns)

    # -- the joined frame --------------------------------------------------

    def joined(self) -> DataFrame:
        """Full outer match on the key: ``_l_*`` and ``_r_*`` columns, one row per key."""
        k = self.key
        lcols = [F.col(c).alias(f"_l_{c}") for c in self.columns] + [F.lit(True).alias("_l_present")]
        rcols = [F.col(c).alias(f"_r_{c}") for c in self.columns] + [F.lit(True).alias("_r_present")]
        left = self.left.select(*lcols)
        right = self.right.select(*rcols)
        matched = left.where(F.col(f"_l_{k}").isNotNull()).join(
            right.where(F.col(f"_r_{k}").isNotNull()), F.col(f"_l_{k}") == F.col(f"_r_{k}"), "full")
        left_nulls = left.where(F.col(f"_l_{k}").isNull())
        right_nulls = right.where(F.col(f"_r_{k}").isNull())
        for c in right.columns:
            left_nulls = left_nulls.withColumn(c, F.lit(None).cast(right.schema[c].dataType))
        for c in left.columns:
            right_nulls = right_nulls.withColumn(c, F.lit(None).cast(left.schema[c].dataType))
        order = matched.columns
        return matched.unionByName(left_nulls.select(*order)).unionByName(right_nulls.select(*order))

    def _diff(self, name: str, rule: Rule, j: DataFrame) -> Column:
        lc, rc = F.col(f"_l_{name}"), F.col(f"_r_{name}")
        dtype = self.left.schema[name].dataType
        if rule.kind == "numeric":
            text = F.concat(F.lit("|"), value_text(lc, dtype), F.lit(" - "), value_text(rc, dtype),
                            F.lit(f"| > {plain_text(rule.tol)}"))
            return F.when(F.abs(lc - rc) <= F.lit(rule.tol), F.lit(None).cast("string")).otherwise(text)
        text = F.concat(value_text(lc, dtype), F.lit(" != "), value_text(rc, dtype))
        return F.when(lc == rc, F.lit(None).cast("string")).otherwise(text)

    def annotate(self, j: DataFrame) -> DataFrame:
        """Add key, side, per-column differences and summary to the joined frame."""
        k = self.key
        lname, rname = self.names
        side = (F.when(F.col(f"_l_{k}").isNull(), F.lit(rname))
                 .when(F.col(f"_r_{k}").isNull(), F.lit(lname))
                 .otherwise(F.lit("both")))
        out = j.withColumn("_key", F.coalesce(F.col(f"_l_{k}"), F.col(f"_r_{k}"))).withColumn("side", side)
        for n, r in self.compared:
            out = out.withColumn(f"{n}_diff", self._diff(n, r, out))
        terms = [F.when(F.col(f"{n}_diff").isNotNull(), F.concat(F.lit(f"{n}:"), F.col(f"{n}_diff")))
                 for n, _ in self.compared]
        joined_terms = F.nullif(F.concat_ws(";", *terms), F.lit("")) if terms else F.lit(None).cast("string")
        summary = F.when(F.col("side") == "both", joined_terms).otherwise(F.concat(F.col("side"), F.lit(" only")))
        return out.withColumn("summary", summary)

    # -- results ----------------------------------------------------------

    def wide(self, annotated: DataFrame | None = None) -> DataFrame:
        a = annotated if annotated is not None else self.annotate(self.joined())
        lname, rname = self.names
        cols = [F.col("_key").alias(self.key)]
        cols += [F.col(f"_l_{n}").alias(f"{n}_{lname}") for n, _ in self.compared]
        cols += [F.col(f"_r_{n}").alias(f"{n}_{rname}") for n, _ in self.compared]
        cols += [F.col("side")]
        cols += [F.col(f"{n}_diff") for n, _ in self.compared]
        cols += [F.col("summary")]
        return a.select(*cols)

    def long(self, annotated: DataFrame | None = None, sort: bool = True) -> DataFrame:
        a = annotated if annotated is not None else self.annotate(self.joined())
        lname, rname = self.names
        summary = F.when(F.col("_key").isNotNull(), F.col("summary"))

        def side_struct(prefix: str, name: str) -> Column:
            fields = [F.col(f"{prefix}{c}").alias(c) for c in self.columns]
            return F.struct(*fields, F.lit(name).alias("source"), summary.alias("summary"),
                            F.col(f"{prefix}present").alias("_present"))

        rows = (a.select(F.explode(F.array(side_struct("_l_", lname), side_struct("_r_", rname))).alias("_row"))
                 .where(F.col("_row._present"))
                 .select(*[F.col(f"_row.{c}").alias(c) for c in self.columns + ["source", "summary"]]))
        if sort:
            rows = rows.orderBy(F.col(self.key).asc_nulls_first(), F.col("source").asc())
        return rows


def reconcile_wide(left: DataFrame, right: DataFrame, rules, names=("left", "right")) -> DataFrame:
    """Wide comparison result of two tables (see module docs)."""
    return Comparison(left, right, rules, names).wide()


def reconcile_long(left: DataFrame, right: DataFrame, rules, names=("left", "right")) -> DataFrame:
    """Long comparison result of two tables, sorted by key then source."""
    return Comparison(left, right, rules, names).long()


# Presets of the bill reconciliation.
CARRIER, OWN = "carrier", "own"

FREIGHT_RULES = [
    ("waybill_no", KEY), ("shipment_nos", INFO), ("ship_date", INFO), ("warehouse_code", INFO),
    ("forwarder", INFO), ("n_pieces", numeric(0.001)), ("unit_price", numeric(0.001)),
    ("chargeable_weight", numeric(0.001)),
]

CUSTOMS_RULES = [
    ("customs_week", KEY), ("waybill_nos", INFO), ("forwarder", INFO), ("amount", numeric(0.001)),
]

# The generic comparison shown on the freight sides, with its own tolerances.
FREIGHT_AUDIT_RULES = [
    ("waybill_no", KEY), ("shipment_nos", EXACT), ("warehouse_code", EXACT), ("n_pieces", numeric(0.0)),
    ("unit_price", numeric(0.01)), ("chargeable_weight", numeric(0.5)), ("ship_date", INFO),
    ("forwarder", INFO),
]


# SQL statements of the same rules (DuckDB dialect), used to test the jobs.
def comparison_sql(left: str, right: str, rules, names=("left", "right")) -> tuple[str, str]:
    """(wide, long) SQL of comparing the tables ``left`` and ``right``.

    The long statement reads the wide one as a table named ``<left>_wide``.
    """
    key = [n for n, r in rules if r.kind == "key"][0]
    compared = [(n, r) for n, r in rules if r.kind in ("exact", "numeric")]
    lname, rname = names
    diffs = []
    for n, r in compared:
        if r.kind == "numeric":
            diffs.append(f"case when abs(l.{n} - r.{n}) <= {plain_text(r.tol)} then null else "
                         f"'|' || l.{n}::varchar || ' - ' || r.{n}::varchar || '| > {plain_text(r.tol)}' end"
                         f" as {n}_diff")
        else:
            diffs.append(f"case when l.{n} = r.{n} then null else l.{n}::varchar || ' != ' || r.{n}::varchar end"
                         f" as {n}_diff")
    terms = ", ".join(f"case when {n}_diff is not null then '{n}:' || {n}_diff end" for n, _ in compared)
    cols = ", ".join([f"l.{n} as {n}_{lname}" for n, _ in compared] + [f"r.{n} as {n}_{rname}" for n, _ in compared])
    wide = f"""
select {key}, {", ".join(f"{n}_{lname}" for n, _ in compared)}, {", ".join(f"{n}_{rname}" for n, _ in compared)},
       side, {", ".join(f"{n}_diff" for n, _ in compared)},
       case when side = 'both' then nullif(concat_ws(';', {terms}), '') else side || ' only' end as summary
from (select coalesce(l.{key}, r.{key}) as {key}, {cols},
             case when l.{key} is null then '{rname}' when r.{key} is null then '{lname}' else 'both' end as side,
             {", ".join(diffs)}
      from {left} l full outer join {right} r on l.{key} = r.{key}) j
"""
    sel = "t.*"
    long = f"""
select {sel}, '{lname}' as source, w.summary from {left} t left join {left}_wide w on w.{key} = t.{key}
union all
select {sel}, '{rname}' as source, w.summary from {right} t left join {left}_wide w on w.{key} = t.{key}
order by {key} nulls first, source
"""
    return wide, long
