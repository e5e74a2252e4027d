"""Provider-network reconciliation of claim lines.

A claim's repriced network code maps to the network the claim is *expected*
to use. Each adjudication result key of a claim line carries a *base*
network and may have an *override*. Reconciliation finds keys whose
*effective* network (override, else base) differs from the expected one,
logs them to the mismatch queue, inserts missing overrides and corrects wrong
ones. Two variants exist: the current one works per result key with a fixed
cut-off date; the legacy one works per claim with a one-day lookback.

Plan shape: the small network map is folded into one sorted array of
targets per code and broadcast after a size check; claims are filtered,
matched to the map and code-tested before the large joins, so the shuffles on
claim id, line id and result-key id carry only eligible rows. Choosing among
several matching map rows is an array operation on each row, not a shuffle.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from claimforge.functions.columns import (as_datetime, name_key, names_differ, network_level,
                                          ts_literal)
from claimforge.rules import DEFAULT_RULES, Rules
from claimforge.sources.tables import TableSet, bounded_broadcast

# Dimension tables are broadcast only below this many rows.
DIMENSION_ROWS = 100_000

OVERRIDE_COLUMNS = ["adjudication_result_key_id", "provider_network_id", "network_level_id",
                    "network_reason_id", "level_reason_id", "created_user_name", "created_date",
                    "modified_user_name", "modified_date", "active"]

QUEUE_COLUMNS = ["claim_id", "claim_ud", "repriced_network", "ark_network", "arko_network",
                 "expected_network", "to_process", "created_user_name", "created_date",
                 "modified_date", "modified_user_name"]


@dataclass(frozen=True)
class ReconTables:
    """The input tables of a reconciliation run."""

    claims: DataFrame
    claim_lines: DataFrame
    result_keys: DataFrame
    overrides: DataFrame
    networks: DataFrame
    network_map: DataFrame
    claim_codes: DataFrame
    result_codes: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "ReconTables":
        t = TableSet(spark, folder)
        return cls(claims=t["claims"], claim_lines=t["claim_lines"],
                   result_keys=t["result_keys"], overrides=t["network_overrides"],
                   networks=t["networks"], network_map=t["network_map"],
                   claim_codes=t["claim_codes"], result_codes=t["result_codes"])

    def with_claims(self, claims: DataFrame) -> "ReconTables":
        return ReconTables(claims, self.claim_lines, self.result_keys, self.overrides,
                           self.networks, self.network_map, self.claim_codes, self.result_codes)

    def with_overrides(self, overrides: DataFrame) -> "ReconTables":
        return ReconTables(self.claims, self.claim_lines, self.result_keys, overrides,
                           self.networks, self.network_map, self.claim_codes, self.result_codes)


def legacy_since(now: dt.datetime | str) -> dt.datetime:
    """The legacy variant's cut-off: one day before ``now``."""
    return as_datetime(now) - dt.timedelta(days=1)


# ----------------------------------------------------------------------------
# Eligibility and code tests
# ----------------------------------------------------------------------------

def eligible_claims(claims: DataFrame, rules: Rules = DEFAULT_RULES,
                    since: dt.datetime | str | None = None) -> DataFrame:
    """Claims changed at or after ``since`` whose status is not excluded.

    A NULL modified date or status drops the claim (SQL three-valued logic).
    """
    cond = ~F.col("adjudication_status_id").isin(list(rules.excluded_statuses))
    if since is not None:
        cond = (F.col("modified_date") >= ts_literal(since)) & cond
    return claims.filter(cond)


def live_lines(claim_lines: DataFrame) -> DataFrame:
    """Lines that are not negated; a NULL flag counts as negated."""
    return claim_lines.filter(F.col("is_negated") == F.lit(False))


def eligible_lines(t: ReconTables, rules: Rules = DEFAULT_RULES,
                   since: dt.datetime | str | None = None) -> DataFrame:
    """Lines reconciliation may look at, with their claim's columns."""
    claims = eligible_claims(t.claims, rules, since).select(
        "claim_id", "claim_ud", "repriced_network", "adjudication_status_id", "modified_date")
    lines = live_lines(t.claim_lines).select("claim_procedure_id", "claim_id",
                                             "claim_line_sequence")
    return lines.join(claims, "claim_id").select(
        "claim_procedure_id", "claim_id", "claim_line_sequence", "claim_ud",
        "repriced_network", "adjudication_status_id", "modified_date")


def without_excluded_codes(claims: DataFrame, claim_codes: DataFrame,
                           rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Claims with no excluded result code, including claims with no code at all."""
    excluded = (claim_codes.filter(F.col("result_code_id").isin(list(rules.excluded_codes)))
                .select("claim_id"))
    return claims.join(excluded, "claim_id", "left_anti")


def with_other_code(claims: DataFrame, claim_codes: DataFrame, result_codes: DataFrame,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Claims with at least one known result code that is not excluded."""
    known = bounded_broadcast(result_codes.select("result_code_id"), DIMENSION_ROWS)
    ordinary = (claim_codes.filter(~F.col("result_code_id").isin(list(rules.excluded_codes)))
                .join(known, "result_code_id", "left_semi")
                .select("claim_id"))
    return claims.join(ordinary, "claim_id", "left_semi")


def apply_code_test(claims: DataFrame, t: ReconTables, code_test: str | None,
                    rules: Rules) -> DataFrame:
    if code_test == "exclude":
        return without_excluded_codes(claims, t.claim_codes, rules)
    if code_test == "other":
        return with_other_code(claims, t.claim_codes, t.result_codes, rules)
    return claims


# ----------------------------------------------------------------------------
# Network names and the map
# ----------------------------------------------------------------------------

def network_names(networks: DataFrame) -> DataFrame:
    return bounded_broadcast(networks.select("provider_network_id", "provider_network_nm"),
                             DIMENSION_ROWS)


def map_targets(network_map: DataFrame) -> DataFrame:
    """Per code key, the distinct map rows as an array sorted by name, then id.

    Codes compare ignoring case and trailing spaces. NULL names sort first.
    """
    return bounded_broadcast(
        network_map
        .select(name_key("repriced_network").alias("code_key"),
                F.struct(F.col("provider_network_nm").alias("name"),
                         F.col("provider_network_id").alias("id")).alias("target"))
        .groupBy("code_key")
        .agg(F.sort_array(F.collect_set("target")).alias("targets")),
        DIMENSION_ROWS)


def _with_override_names(rows: DataFrame, networks: DataFrame) -> DataFrame:
    """``override_network`` and ``override_known`` of each row's ``override_network_id``."""
    over = network_names(networks).select(
        F.col("provider_network_id").alias("override_network_id"),
        F.col("provider_network_nm").alias("override_network"),
        F.lit(True).alias("override_known"))
    return rows.join(over, "override_network_id", "left")


def _mapped_claims(t: ReconTables, rules: Rules, since: dt.datetime | str | None,
                   mapped_only: bool) -> DataFrame:
    """Eligible claims with the map targets of their code."""
    claims = (eligible_claims(t.claims, rules, since)
              .select("claim_id", "claim_ud", "repriced_network", "modified_user_name",
                      name_key("repriced_network").alias("code_key")))
    return claims.join(map_targets(t.network_map), "code_key",
                       "inner" if mapped_only else "left").drop("code_key")


def _keys_of(claims: DataFrame, t: ReconTables, keyed_only: bool) -> DataFrame:
    """The claims' result keys with their base networks and overrides."""
    lines = live_lines(t.claim_lines).select("claim_procedure_id", "claim_id",
                                             "claim_line_sequence")
    rows = lines.join(claims, "claim_id")
    keys = t.result_keys.select("adjudication_result_key_id", "claim_procedure_id",
                                F.col("provider_network_id").alias("base_network_id"))
    rows = rows.join(keys, "claim_procedure_id", "inner" if keyed_only else "left")
    overrides = t.overrides.select(
        "adjudication_result_key_id",
        F.col("provider_network_id").alias("override_network_id"),
        F.struct(*OVERRIDE_COLUMNS).alias("ov"))
    rows = rows.join(overrides, "adjudication_result_key_id", "left")
    base = network_names(t.networks).select(
        F.col("provider_network_id").alias("base_network_id"),
        F.col("provider_network_nm").alias("base_network"))
    return _with_override_names(rows.join(base, "base_network_id", "left"), t.networks)


def resolved_keys(t: ReconTables, rules: Rules = DEFAULT_RULES,
                  since: dt.datetime | str | None = None, code_test: str | None = None,
                  mapped_only: bool = True, keyed_only: bool = True) -> DataFrame:
    """Eligible result keys with base and override names and the map targets.

    One row per (eligible line, result key, override row). ``targets`` holds
    the claim's matching map rows (NULL when the claim is unmapped and
    ``mapped_only`` is false). ``ov`` is the whole override row, NULL without one.
    """
    claims = apply_code_test(_mapped_claims(t, rules, since, mapped_only), t, code_test, rules)
    return _keys_of(claims, t, keyed_only)


def _first(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(1))


def _min_id(arr: Column) -> Column:
    return F.array_min(F.transform(arr, lambda e: e["id"]))


# ----------------------------------------------------------------------------
# Detection
# ----------------------------------------------------------------------------

def resolve_networks(t: ReconTables, rules: Rules = DEFAULT_RULES,
                     since: dt.datetime | str | None = None) -> DataFrame:
    """Base, override, expected and effective network of every eligible key.

    One row per result key and distinct matching map row; an unmapped claim
    gives one row with NULL expected network.
    """
    rows = resolved_keys(t, rules, since, mapped_only=False)
    return (rows.select("*", F.explode_outer("targets").alias("target"))
            .select("claim_id", "claim_procedure_id", "adjudication_result_key_id",
                    "base_network_id", "base_network", "override_network_id",
                    "override_network",
                    F.col("target.id").alias("expected_network_id"),
                    F.col("target.name").alias("expected_network"),
                    F.coalesce("override_network", "base_network").alias("effective_network")))


def line_mismatches(t: ReconTables, rules: Rules = DEFAULT_RULES,
                    since: dt.datetime | str | None = None) -> DataFrame:
    """Current detection: one row per result key whose effective name is wrong.

    Keys of eligible, mapped claims without excluded codes. When several map
    rows match, the smallest differing expected name is reported.
    """
    return mismatches_of(resolved_keys(t, rules, since, code_test="exclude"))


def mismatches_of(rows: DataFrame, *more: Column) -> DataFrame:
    """Current detection over resolved keys (see ``resolved_keys``), with ``more`` columns."""
    effective = F.coalesce("override_network", "base_network")
    wrong = F.filter("targets", lambda e: names_differ(effective, e["name"]))
    return (rows.filter(effective.isNotNull())
            .withColumn("wrong", wrong)
            .filter(F.size("wrong") > 0)
            .select("claim_id", "claim_ud", "repriced_network", "claim_line_sequence",
                    "adjudication_result_key_id",
                    F.col("base_network").alias("ark_network"),
                    F.col("override_network").alias("arko_network"),
                    _first(F.col("wrong"))["name"].alias("expected_network"), *more))


def claim_mismatches(t: ReconTables, rules: Rules = DEFAULT_RULES,
                     now: dt.datetime | str | None = None) -> DataFrame:
    """Legacy detection: one row per recently changed claim with a wrong line.

    Lines without a result key and unmapped claims take part. A line
    qualifies when its base or override name differs from the expected name
    and the override id does not already equal the map id. The reported line
    is the smallest line id, then key id, expected and override name.
    The per-claim choice is an aggregate, so a claim with very many lines is
    combined map-side before the shuffle.
    """
    return claim_mismatches_of(resolved_keys(t, rules, legacy_since(now), code_test="other",
                                             mapped_only=False, keyed_only=False))


def claim_mismatches_of(rows: DataFrame) -> DataFrame:
    """Legacy detection over already resolved keys."""
    no_target = F.array(F.struct(F.lit(None).cast("string").alias("name"),
                                 F.lit(None).cast("int").alias("id")))
    targets = F.coalesce(F.col("targets"), no_target)
    b, o, oid = F.col("base_network"), F.col("override_network"), F.col("override_network_id")

    def qualifies(e: Column) -> Column:
        name_wrong = names_differ(b, e["name"]) | (o.isNotNull() & names_differ(o, e["name"]))
        id_open = oid.isNull() | (e["id"].isNotNull() & (oid != e["id"]))
        return name_wrong & id_open

    pick = F.struct(
        F.col("claim_procedure_id"), F.col("adjudication_result_key_id"),
        F.col("hit")["name"].alias("expected_network"), o.alias("arko_network"),
        b.alias("ark_network"), F.col("claim_ud"), F.col("repriced_network"),
        F.col("modified_user_name"))
    return (rows.withColumn("hit", _first(F.filter(targets, qualifies)))
            .filter(F.col("hit").isNotNull())
            .groupBy("claim_id").agg(F.min(pick).alias("p"))
            .select("claim_id", "p.claim_ud", "p.repriced_network", "p.modified_user_name",
                    "p.ark_network", "p.arko_network", "p.expected_network"))


def tracking_rows(mismatches: DataFrame, user: str, now: dt.datetime | str,
                  variant: str = "current") -> DataFrame:
    """Mismatch-queue rows for detected mismatches, pending (``to_process`` true).

    The current variant stamps the run's user as modifier; the legacy one keeps
    the claim's last editor.
    """
    stamp = ts_literal(now)
    modifier = F.lit(user) if variant == "current" else F.col("modified_user_name")
    return mismatches.select(
        "claim_id", "claim_ud", "repriced_network", "ark_network", "arko_network",
        "expected_network", F.lit(True).alias("to_process"),
        F.lit(user).alias("created_user_name"), stamp.alias("created_date"),
        stamp.alias("modified_date"), modifier.cast("string").alias("modified_user_name"))


def duplicate_map_codes(network_map: DataFrame) -> DataFrame:
    """Codes with more than one map row, and how many distinct networks they name."""
    pair = F.struct("provider_network_id", "provider_network_nm")
    return (network_map.groupBy(name_key("repriced_network").alias("code_key"))
            .agg(F.min("repriced_network").alias("repriced_network"),
                 F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(pair).alias("networks"))
            .filter(F.col("rows") > 1)
            .select("repriced_network", "rows", "networks"))


def network_levels(networks: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The level reconciliation writes with an override of each network."""
    return networks.select("provider_network_id", "provider_network_nm",
                           network_level(F.col("provider_network_id"), rules)
                           .alias("network_level_id"))


# ----------------------------------------------------------------------------
# Repair
# ----------------------------------------------------------------------------

def _insert_ids() -> Column:
    """Ids of the map rows whose name differs from the key's base network."""
    base = F.col("base_network")
    return F.array_distinct(F.transform(
        F.filter("targets", lambda e: names_differ(base, e["name"])), lambda e: e["id"]))


def _new_override(network_id: Column, rules: Rules, user: str,
                  now: dt.datetime | str) -> list[Column]:
    """The columns of a new override to ``network_id``, in the table's order."""
    stamp = ts_literal(now)
    values = {"adjudication_result_key_id": F.col("adjudication_result_key_id"),
              "provider_network_id": network_id,
              "network_level_id": network_level(network_id, rules),
              "network_reason_id": F.lit(rules.reason), "level_reason_id": F.lit(rules.reason),
              "created_user_name": F.lit(user), "created_date": stamp,
              "modified_user_name": F.lit(user), "modified_date": stamp, "active": F.lit(True)}
    return [values[name].alias(name) for name in OVERRIDE_COLUMNS]


def new_overrides_of(rows: DataFrame, rules: Rules, user: str,
                     now: dt.datetime | str) -> DataFrame:
    """Override rows for keys without one whose base name differs from the map."""
    return (rows.filter(F.col("ov").isNull())
            .select("adjudication_result_key_id", F.explode(_insert_ids()).alias("network_id"))
            .select(*_new_override(F.col("network_id"), rules, user, now)).drop("created_date"))


def missing_overrides(t: ReconTables, rules: Rules = DEFAULT_RULES,
                      since: dt.datetime | str | None = None, user: str = "",
                      now: dt.datetime | str | None = None) -> DataFrame:
    """Current insert step: new overrides for keys lacking one with a wrong base."""
    return new_overrides_of(resolved_keys(t, rules, since, code_test="exclude"), rules, user, now)


def missing_overrides_legacy(t: ReconTables, rules: Rules = DEFAULT_RULES,
                             now: dt.datetime | str | None = None,
                             user: str = "") -> DataFrame:
    """Legacy insert step: as the current one, one-day lookback, no code test."""
    rows = resolved_keys(t, rules, legacy_since(now), code_test=None)
    return new_overrides_of(rows, rules, user, now)


def _corrected(rows: DataFrame, rules: Rules, require_known: bool,
               with_base: bool) -> DataFrame:
    """New state of override rows whose (effective) name differs from the map."""
    name = F.coalesce("override_network", "base_network") if with_base else F.col("override_network")
    wrong = F.filter("targets", lambda e: names_differ(name, e["name"]))
    rows = rows.filter(F.col("ov").isNotNull())
    if require_known:
        rows = rows.filter(F.col("override_known"))
    new_id = _min_id(F.col("wrong"))
    return (rows.withColumn("wrong", wrong)
            .filter(F.size("wrong") > 0)
            .select(F.col("ov.adjudication_result_key_id"),
                    new_id.alias("provider_network_id"),
                    network_level(new_id, rules, F.col("ov.network_level_id"))
                    .alias("network_level_id"),
                    F.lit(rules.reason).alias("network_reason_id"),
                    F.lit(rules.reason).alias("level_reason_id"),
                    "ov.created_user_name", "ov.created_date", "ov.modified_user_name",
                    "ov.modified_date", "ov.active",
                    F.col("ov.provider_network_id").alias("old_network_id"),
                    F.col("ov.network_level_id").alias("old_level_id")))


def correct_overrides(t: ReconTables, rules: Rules = DEFAULT_RULES,
                      since: dt.datetime | str | None = None,
                      keep_old_id: bool = False) -> DataFrame:
    """Current update step: overrides naming a known but wrong network.

    The claim needs an ordinary (known, not excluded) result code, unless the
    rules apply the detection exclusion here too. The new network is the
    smallest map id among the map rows it differs from.
    """
    code_test = "exclude" if rules.update_uses_exclusion else "other"
    out = _corrected(resolved_keys(t, rules, since, code_test=code_test), rules,
                     require_known=True, with_base=False).drop("old_level_id")
    return out if keep_old_id else out.drop("old_network_id")


def correct_overrides_legacy(t: ReconTables, rules: Rules = DEFAULT_RULES,
                             now: dt.datetime | str | None = None,
                             keep_old_id: bool = False) -> DataFrame:
    """Legacy update step: overrides whose effective name is wrong, no code test."""
    out = _corrected(resolved_keys(t, rules, legacy_since(now), code_test=None), rules,
                     require_known=False, with_base=True).drop("old_level_id")
    return out if keep_old_id else out.drop("old_network_id")


def override_changes(t: ReconTables, rules: Rules = DEFAULT_RULES,
                     since: dt.datetime | str | None = None) -> DataFrame:
    """What the current update step changes: old and new network and level per override."""
    code_test = "exclude" if rules.update_uses_exclusion else "other"
    fixed = _corrected(resolved_keys(t, rules, since, code_test=code_test), rules,
                       require_known=True, with_base=False)
    return fixed.select("adjudication_result_key_id", "old_network_id",
                        F.col("provider_network_id").alias("new_network_id"),
                        "old_level_id", F.col("network_level_id").alias("new_level_id"))


def mismatch_summary(mismatches: DataFrame) -> DataFrame:
    """Mismatched result keys and claims per expected and effective network name.

    A partial aggregate: a network pair holding most mismatches is combined
    map-side before the shuffle; distinct claims are counted the same way.
    """
    effective = F.coalesce("arko_network", "ark_network")
    return (mismatches.groupBy("expected_network", effective.alias("effective_network"))
            .agg(F.count(F.lit(1)).alias("result_keys"),
                 F.count_distinct("claim_id").alias("claims")))


def with_inserted(overrides: DataFrame, inserted: DataFrame,
                  now: dt.datetime | str) -> DataFrame:
    """The override table after the insert step; new rows are created at ``now``."""
    return overrides.select(*OVERRIDE_COLUMNS).unionByName(
        inserted.withColumn("created_date", ts_literal(now)).select(*OVERRIDE_COLUMNS))


def with_corrections(overrides: DataFrame, corrected: DataFrame) -> DataFrame:
    """Replace each corrected override row by its new state; others unchanged."""
    fix = corrected.select(
        F.col("adjudication_result_key_id").alias("k"), F.col("old_network_id").alias("n"),
        F.struct(*OVERRIDE_COLUMNS).alias("fixed"))
    joined = overrides.join(
        fix, (overrides["adjudication_result_key_id"] == fix["k"])
        & overrides["provider_network_id"].eqNullSafe(fix["n"]), "left")
    return joined.select(*[F.when(F.col("fixed").isNotNull(), F.col(f"fixed.{c}"))
                           .otherwise(overrides[c]).alias(c) for c in OVERRIDE_COLUMNS])


def report_order() -> list[Column]:
    """Newest first, then claim id, then every other queue column (NULLs first)."""
    rest = [F.col(c).asc_nulls_first() for c in QUEUE_COLUMNS
            if c not in ("claim_id", "created_date")]
    return [F.col("created_date").desc(), F.col("claim_id").asc(), *rest]


def daily_report(queue: DataFrame, now: dt.datetime | str) -> DataFrame:
    """Queue rows created since midnight of ``now``'s day, newest first."""
    midnight = ts_literal(as_datetime(now).date())
    return (queue.filter(F.col("created_date") >= midnight)
            .select(*QUEUE_COLUMNS)
            .orderBy(*report_order()))


# ----------------------------------------------------------------------------
# One run over one resolved frame
# ----------------------------------------------------------------------------

def code_flags(claim_codes: DataFrame, result_codes: DataFrame,
               rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per claim with codes: does it have an ``excluded`` one, and a known ``ordinary`` one?"""
    known = bounded_broadcast(result_codes.select("result_code_id", F.lit(True).alias("known")),
                              DIMENSION_ROWS)
    excluded = F.col("result_code_id").isin(list(rules.excluded_codes))
    return (claim_codes.join(known, "result_code_id", "left").groupBy("claim_id")
            .agg(F.bool_or(excluded).alias("excluded"),
                 F.bool_or(~excluded & F.col("known")).alias("ordinary")))


def run_keys(t: ReconTables, rules: Rules = DEFAULT_RULES,
             since: dt.datetime | str | None = None, variant: str = "current") -> DataFrame:
    """The keys that some step of a run touches, resolved once for all steps.

    Columns as in ``resolved_keys``, and what each step's code test says about the claim:
    ``detects``, ``inserts`` and ``corrects``. Each fact table is scanned once. Keys whose
    networks agree with the map are left out, so what remains is small.
    """
    claims = (_mapped_claims(t, rules, since, mapped_only=variant == "current")
              .join(code_flags(t.claim_codes, t.result_codes, rules), "claim_id", "left"))
    clean = ~F.coalesce("excluded", F.lit(False))
    ordinary = F.coalesce("ordinary", F.lit(False))
    if variant == "current":
        tests = (clean, clean, clean if rules.update_uses_exclusion else ordinary)
    else:
        tests = (ordinary, F.lit(True), F.lit(True))
    claims = (claims.withColumns(dict(zip(("detects", "inserts", "corrects"), tests, strict=True)))
              .drop("excluded", "ordinary").filter("detects or inserts or corrects"))
    base, over = F.col("base_network"), F.col("override_network")

    def wrong(e: Column) -> Column:
        # The current steps compare the effective name, the legacy ones also the base alone.
        names = names_differ(F.coalesce(over, base), e["name"])
        return names if variant == "current" else names | names_differ(base, e["name"])

    touched = F.exists("targets", wrong)
    return _keys_of(claims, t, keyed_only=variant == "current").filter(
        touched if variant == "current" else touched | F.col("targets").isNull())


def after_insert(rows: DataFrame, networks: DataFrame, rules: Rules, user: str,
                 now: dt.datetime | str) -> DataFrame:
    """The keys of ``run_keys`` after the insert step; rows of new overrides are ``inserted``."""
    lacking = (F.col("inserts") & F.col("ov").isNull()
               & F.col("adjudication_result_key_id").isNotNull())
    new_id = F.col("new_id")
    new = F.when(new_id.isNotNull(), F.struct(*_new_override(new_id, rules, user, now)))
    return _with_override_names(
        rows.drop("override_network", "override_known")
        .select("*", F.explode_outer(F.when(lacking, _insert_ids())).alias("new_id"))
        .withColumns({"inserted": new_id.isNotNull(), "ov": F.coalesce(new, "ov"),
                      "override_network_id": F.coalesce("new_id", "override_network_id")})
        .drop("new_id"), networks)


def corrections_of(rows: DataFrame, rules: Rules, variant: str = "current") -> DataFrame:
    """The update step over the keys of ``after_insert``, with each override's old network."""
    current = variant == "current"
    return _corrected(rows.filter("corrects"), rules, require_known=current,
                      with_base=not current).drop("old_level_id")


def after_update(rows: DataFrame, networks: DataFrame) -> DataFrame:
    """The keys of ``after_insert`` with the override networks that the current update step sets."""
    over = F.col("override_network")
    wrong = F.filter("targets", lambda e: names_differ(over, e["name"]))
    fixed = F.when(F.col("corrects") & F.col("override_known") & (F.size(wrong) > 0), _min_id(wrong))
    return _with_override_names(
        rows.withColumn("override_network_id", F.coalesce(fixed, "override_network_id"))
        .drop("override_network", "override_known"), networks)


def unrepaired(t: ReconTables, rules: Rules = DEFAULT_RULES,
               since: dt.datetime | str | None = None) -> DataFrame:
    """Mismatches that a whole current run leaves, each with the first reason that holds.

    ``map``: the override already names a network that the map lists for the claim, so there
    is nothing better to set (the names of map and network differ). ``override``: the update
    step skips overrides without a known network. ``code``: the claim has no result code that
    the update step accepts. Later runs log these keys again. A key with several overrides
    has one row, for the smallest expected, then override name.
    """
    # Stamps don't matter here, as only networks are compared.
    inserted = after_insert(run_keys(t, rules, since), t.networks, rules, "", "2000-01-01")
    rows = after_update(inserted, t.networks)
    listed = F.exists("targets", lambda e: e["id"] == F.col("override_network_id"))
    reason = (F.when(listed, "map").when(F.col("override_known").isNull(), "override")
              .otherwise("code"))
    found = mismatches_of(rows.filter("detects"), reason.alias("reason"))
    pick = F.struct("expected_network", "arko_network", "ark_network", "claim_id", "claim_ud", "reason")
    return (found.groupBy("adjudication_result_key_id").agg(F.min(pick).alias("p"))
            .select("p.claim_id", "p.claim_ud", "adjudication_result_key_id", "p.ark_network",
                    "p.arko_network", "p.expected_network", "p.reason"))
