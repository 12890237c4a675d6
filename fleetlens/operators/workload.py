"""Query-store workload analysis: top plans, leaderboards, regressions, forced plans, top queries.

Runtime statistics hold one row per plan and hourly interval.  They are
aggregated per plan (or per query and period) first, and only the small
per-plan result is joined to the plan table.  Means are unweighted averages
of interval averages, as the query store reports them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.common import dec_round, exact_ratio, first_match, pct, top_n, ts_lit

PLAN_KEY = ["server_name", "database_name", "plan_id"]
DB = ["server_name", "database_name"]


def dedupe_runtime(qs_runtime: DataFrame) -> DataFrame:
    return qs_runtime.dropDuplicates(["server_name", "database_name", "interval_start", "plan_id"])


def dedupe_plans(qs_plans: DataFrame) -> DataFrame:
    return qs_plans.dropDuplicates(PLAN_KEY)


def flatten_text(col: str, max_chars: int = 500):
    """Collapse white-space runs to one space, trim, and cut to ``max_chars`` characters."""
    return F.substring(F.trim(F.regexp_replace(F.col(col), r"\s+", " ")), 1, max_chars)


def capture_top_plans(qs_runtime: DataFrame, qs_plans: DataFrame, as_of=None, n: int = 50) -> DataFrame:
    """Per database, the non-internal plans with the highest mean CPU in its latest closed interval."""
    now = ts_lit(as_of)
    rt = dedupe_runtime(qs_runtime.filter(F.col("interval_end") <= now))
    latest = rt.groupBy(*DB).agg(F.max("interval_end").alias("interval_end"))
    last = rt.join(latest, DB + ["interval_end"], "left_semi")
    plans = dedupe_plans(qs_plans.filter(~F.col("is_internal"))).select(*PLAN_KEY, "query_id", "query_text")
    ranked = top_n(last.join(plans, PLAN_KEY), DB, [F.col("avg_cpu_us").desc(), F.col("plan_id")], n)
    return ranked.select(*DB, "interval_start", "plan_id", "query_id",
                         flatten_text("query_text").alias("query_text"), "executions", "avg_cpu_us",
                         "avg_duration_us", F.col("rank").cast("int"))


def plan_stats(runtime: DataFrame) -> DataFrame:
    """Per plan: summed executions and unweighted means of the interval averages."""
    return runtime.groupBy(*PLAN_KEY).agg(
        F.sum("executions").alias("executions"), F.avg("avg_cpu_us").alias("avg_cpu_us"),
        F.avg("avg_duration_us").alias("avg_duration_us"), F.avg("avg_reads").alias("avg_reads"))


def plan_leaderboard(qs_runtime: DataFrame, qs_plans: DataFrame, as_of=None, hours: int = 24,
                     n: int = 25, min_executions: int = 5) -> DataFrame:
    """Per database, queries ranked by CPU of their last-used plan, with a factor against the best plan."""
    now = ts_lit(as_of)
    rt = dedupe_runtime(qs_runtime).filter(F.col("interval_start") >= now - F.expr(f"INTERVAL {hours} HOURS"))
    plans = dedupe_plans(qs_plans).select(*PLAN_KEY, "query_id", "is_forced", "last_run")
    per_plan = plan_stats(rt).join(plans, PLAN_KEY)
    q = Window.partitionBy("server_name", "database_name", "query_id")
    chosen = (per_plan
              .withColumn("plans", F.count("*").over(q))
              .withColumn("best_cpu", F.min("avg_cpu_us").over(q))
              .withColumn("pos", F.row_number().over(
                  q.orderBy(F.col("last_run").desc_nulls_last(), F.col("plan_id").desc())))
              .filter((F.col("pos") == 1) & (F.col("executions") >= min_executions)))
    factor = F.when(F.col("best_cpu") == 0, F.lit(1.0)).otherwise(F.col("avg_cpu_us") / F.col("best_cpu"))
    status = first_match(((F.col("factor") > 2) & (F.col("plans") > 1), "REGRESSED"),
                         (F.col("is_forced"), "PLAN_FORCED"), (F.col("plans") > 1, "MULTI_PLAN"))
    out = chosen.withColumn("factor", factor).withColumn("status", status)
    ranked = top_n(out, DB, [F.col("avg_cpu_us").desc(), F.col("query_id")], n)
    return ranked.select(*DB, "query_id", "plan_id", F.col("plans").cast("bigint"), "executions", "avg_cpu_us",
                         "factor", "status", F.col("rank").cast("int"))


def query_regressions(qs_runtime: DataFrame, qs_plans: DataFrame, as_of=None, factor: float = 2.0,
                      recent_hours: int = 24, baseline_days: int = 7, min_executions: int = 5) -> DataFrame:
    """Queries whose recent CPU or duration exceeds their earlier baseline by ``factor``.

    Both periods are computed in one conditional aggregate per query, so the
    runtime table is scanned and shuffled once.
    """
    now = ts_lit(as_of)
    recent_start = now - F.expr(f"INTERVAL {recent_hours} HOURS")
    base_start = now - F.expr(f"INTERVAL {baseline_days} DAYS")
    plans = dedupe_plans(qs_plans).select(*PLAN_KEY, "query_id", "is_forced")
    rt = dedupe_runtime(qs_runtime).filter(F.col("interval_start") >= base_start).join(plans, PLAN_KEY)
    is_recent = (F.col("interval_start") >= recent_start) & ~F.col("is_forced")
    is_base = F.col("interval_start") < recent_start
    agg = rt.groupBy("server_name", "database_name", "query_id").agg(
        F.sum(F.when(is_recent, F.col("executions"))).alias("recent_exec"),
        F.avg(F.when(is_recent, F.col("avg_cpu_us"))).alias("recent_cpu_us"),
        F.avg(F.when(is_recent, F.col("avg_duration_us"))).alias("recent_duration_us"),
        F.sum(F.when(is_base, F.col("executions"))).alias("base_exec"),
        F.avg(F.when(is_base, F.col("avg_cpu_us"))).alias("base_cpu_us"),
        F.avg(F.when(is_base, F.col("avg_duration_us"))).alias("base_duration_us"),
        F.countDistinct("plan_id").alias("plans"))
    cpu_ratio = F.try_divide(F.col("recent_cpu_us"), F.col("base_cpu_us"))
    dur_ratio = F.try_divide(F.col("recent_duration_us"), F.col("base_duration_us"))
    kept = agg.filter((F.col("recent_exec") >= min_executions) & (F.col("base_exec") >= min_executions)
                      & ((F.col("recent_cpu_us") > F.col("base_cpu_us") * factor)
                         | (F.col("recent_duration_us") > F.col("base_duration_us") * factor)))
    ratio = F.greatest(cpu_ratio, dur_ratio)
    return (kept.withColumn("ratio", ratio)
            .withColumn("severity", F.when(F.col("ratio") > 2 * factor, "CRITICAL").otherwise("WARN"))
            .select("server_name", "database_name", "query_id", "recent_cpu_us", "base_cpu_us",
                    "recent_duration_us", "base_duration_us", "ratio", "plans", "severity"))


def forced_plan_audit(qs_plans: DataFrame, qs_runtime: DataFrame, as_of=None, old_days: int = 180,
                      cheaper_share: float = 0.8) -> DataFrame:
    """Forced plans flagged for force failures, age, or a cheaper alternative plan of the same query."""
    now = ts_lit(as_of)
    plans = dedupe_plans(qs_plans)
    cpu = dedupe_runtime(qs_runtime).groupBy(*PLAN_KEY).agg(F.avg("avg_cpu_us").alias("plan_cpu_us"))
    per_plan = plans.join(cpu, PLAN_KEY, "left")
    q = ["server_name", "database_name", "query_id"]
    best = (per_plan.select(*q, F.col("plan_id").alias("other_plan"), F.col("plan_cpu_us").alias("other_cpu")))
    forced = per_plan.filter(F.col("is_forced"))
    alt = (forced.select(*q, "plan_id").join(best, q)
           .filter(F.col("other_plan") != F.col("plan_id"))
           .groupBy(*q, "plan_id").agg(F.min("other_cpu").alias("best_cpu_us")))
    out = forced.join(alt, q + ["plan_id"], "left")
    rules = [(F.col("force_failures") > 0, "CRITICAL", "force_failures"),
             (F.col("compiled_at") < now - F.expr(f"INTERVAL {old_days} DAYS"), "WARN", "old_plan"),
             (F.col("best_cpu_us") < cheaper_share * F.col("plan_cpu_us"), "WARN", "cheaper_plan")]
    status = first_match(*[(c, s) for c, s, _ in rules])
    reason = first_match(*[(c, r) for c, _, r in rules], default=None)
    return out.select("server_name", "database_name", "query_id", "plan_id", "force_failures", "compiled_at",
                      "plan_cpu_us", "best_cpu_us", status.alias("status"), reason.alias("reason"))


TOP_QUERY_METRICS = ("cpu", "reads", "duration")


def top_queries(qs_runtime: DataFrame, qs_plans: DataFrame, by: str = "cpu", n: int = 20) -> DataFrame:
    """Per server, statements ranked by total CPU, total logical reads or mean elapsed time.

    Totals weight each interval's average by its executions.  The mean
    elapsed ranking only considers queries with more than one execution.
    Means use integer division, as the server reports them.
    """
    if by not in TOP_QUERY_METRICS:
        raise ValueError(f"by must be one of {TOP_QUERY_METRICS}")
    plans = dedupe_plans(qs_plans).select(*PLAN_KEY, "query_id", "query_text")
    rt = dedupe_runtime(qs_runtime).join(plans, PLAN_KEY)
    agg = rt.groupBy("server_name", "database_name", "query_id").agg(
        F.sum("executions").alias("executions"),
        F.sum(F.col("executions") * F.col("avg_cpu_us")).cast("bigint").alias("total_cpu_us"),
        F.sum(F.col("executions") * F.col("avg_reads")).cast("bigint").alias("total_reads"),
        F.sum(F.col("executions") * F.col("avg_duration_us")).cast("bigint").alias("total_duration_us"),
        F.max("query_text").alias("query_text"))
    agg = (agg.withColumn("avg_cpu_us", F.expr("total_cpu_us div nullif(executions, 0)"))
           .withColumn("avg_reads", F.expr("total_reads div nullif(executions, 0)"))
           .withColumn("avg_duration_us", F.expr("total_duration_us div nullif(executions, 0)")))
    metric = {"cpu": "total_cpu_us", "reads": "total_reads", "duration": "avg_duration_us"}[by]
    if by == "duration":
        agg = agg.filter(F.col("executions") > 1)
    ranked = top_n(agg, ["server_name"], [F.col(metric).desc(), F.col("database_name"), F.col("query_id")], n)
    return ranked.select("server_name", "database_name", "query_id", "executions", "total_cpu_us", "avg_cpu_us",
                         "total_reads", "avg_reads", "avg_duration_us",
                         flatten_text("query_text", 2**31 - 1).alias("query_text"), F.col("rank").cast("int"))


def query_variance(qs_runtime: DataFrame, qs_plans: DataFrame, n: int = 30, min_executions: int = 5,
                   min_ratio: int = 5) -> DataFrame:
    """Queries whose elapsed time varies widely: max over min elapsed of at least ``min_ratio``.

    The minimum is the lowest interval mean and the maximum the highest
    interval maximum; "variance" is their difference, in microseconds.
    """
    plans = dedupe_plans(qs_plans).select(*PLAN_KEY, "query_id")
    rt = dedupe_runtime(qs_runtime).join(plans, PLAN_KEY)
    agg = rt.groupBy("server_name", "database_name", "query_id").agg(
        F.sum("executions").alias("executions"),
        F.min("avg_duration_us").cast("bigint").alias("min_duration_us"),
        F.max("max_duration_us").alias("max_duration_us"))
    kept = (agg.filter((F.col("executions") >= min_executions) & (F.col("min_duration_us") > 0))
            .withColumn("ratio", F.expr("max_duration_us div min_duration_us"))
            .filter(F.col("ratio") >= min_ratio)
            .withColumn("variance_us", F.col("max_duration_us") - F.col("min_duration_us")))
    ranked = top_n(kept, ["server_name"], [F.col("variance_us").desc(), F.col("database_name"),
                                           F.col("query_id")], n)
    return ranked.select("server_name", "database_name", "query_id", "executions", "min_duration_us",
                         "max_duration_us", "ratio", "variance_us", F.col("rank").cast("int"))


# Plan-cache reports over ``query_stats`` (server_name, collection_time, plan_handle, start_offset,
# end_offset, sql_handle, executions, cpu_us, elapsed_us, min_elapsed_us, max_elapsed_us,
# logical_reads, physical_reads, logical_writes, spills, grant_kb, used_grant_kb, ideal_grant_kb),
# ``sql_texts`` (server_name, sql_handle, database_name, object_name, text), ``plans``
# (server_name, plan_handle, plan_xml), ``procedure_stats`` and ``cached_plans``.

def _plan_totals(qs_runtime: DataFrame) -> DataFrame:
    """Per plan: executions and execution-weighted totals of elapsed time, CPU and reads over all intervals.

    Aggregated per plan before any join, so the runtime rows are reduced
    map-side and only one row per plan is shuffled.
    """
    return dedupe_runtime(qs_runtime).groupBy(*PLAN_KEY).agg(
        F.sum("executions").alias("executions"),
        F.sum(F.col("executions") * F.col("avg_duration_us")).cast("bigint").alias("elapsed_us"),
        F.sum(F.col("executions") * F.col("avg_cpu_us")).cast("bigint").alias("cpu_us"),
        F.sum(F.col("executions") * F.col("avg_reads")).cast("bigint").alias("logical_reads"),
        F.max("collection_time").alias("collection_time"))


# A batch that calls a stored procedure: EXEC or EXECUTE, then the (possibly schema-qualified) name.
PROCEDURE_CALL = r"^\s*(?i:EXEC(?:UTE)?)\s+([^\s@;(]+)"


def _server_times(totals: DataFrame) -> DataFrame:
    return totals.groupBy("server_name").agg(F.max("collection_time").alias("collection_time"))


def procedures_from_query_store(qs_plans: DataFrame, qs_runtime: DataFrame) -> DataFrame:
    """The ``procedure_stats`` rows that query store reveals: batches that call a stored procedure.

    The procedure name is taken from the call (``EXEC schema.name ...``);
    its executions and totals are summed over every plan of those calls in
    a database.  All rows of a server carry its latest query-store
    collection time, so one ranking covers the server.  Writes are not
    recorded and stay null.
    """
    calls = (dedupe_plans(qs_plans.filter(~F.col("is_internal")))
             .select(*PLAN_KEY, F.regexp_extract("query_text", PROCEDURE_CALL, 1).alias("name"))
             .filter(F.col("name") != ""))
    totals = _plan_totals(qs_runtime)
    per_proc = (totals.drop("collection_time").join(calls, PLAN_KEY)
                .groupBy("server_name", "database_name", "name")
                .agg(F.sum("executions").alias("executions"), F.sum("elapsed_us").alias("elapsed_us"),
                     F.sum("cpu_us").alias("cpu_us"), F.sum("logical_reads").alias("logical_reads")))
    return (per_proc.join(_server_times(totals), "server_name")
            .withColumn("logical_writes", F.lit(None).cast("bigint")))


def procedure_profile(procedure_stats: DataFrame, n: int = 50) -> DataFrame:
    """User procedures with per-execution elapsed time, CPU and I/O, ranked by total elapsed time."""
    per = procedure_stats.filter(F.col("executions") > 0).select(
        "*", F.expr("elapsed_us div executions").alias("avg_elapsed_us"),
        F.expr("cpu_us div executions").alias("avg_cpu_us"),
        F.expr("logical_reads div executions").alias("avg_logical_reads"),
        F.expr("logical_writes div executions").alias("avg_logical_writes"))
    return top_n(per, ["server_name", "collection_time"], [F.col("elapsed_us").desc(), F.col("name")], n)


SYSTEM_DATABASES = ("master", "model", "msdb", "tempdb")
# An element whose attribute values may hold any character but their own quote.
CONVERSION = r"""<PlanAffectingConvert(?=[\s/>])(?:[^>"']|"[^"]*"|'[^']*')*>"""
CONVERSION_ISSUE = r"""\sConvertIssue\s*=\s*("[^"]*"|'[^']*')"""
ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&amp;": "&"}


def _user_statements(query_stats: DataFrame) -> DataFrame:
    kept = query_stats.filter(~F.coalesce("database_name", F.lit("master")).isin(*SYSTEM_DATABASES))
    return kept.dropDuplicates(["server_name", "statement_id"])


def implicit_conversions(query_stats: DataFrame, n: int | None = 50) -> DataFrame:
    """User statements whose cached plan holds type conversions that affect it, by logical reads, with the issues they cause.

    Plans without the element are dropped before anything is shuffled, and only the
    elements found go on, not the plans.
    """
    elements = F.regexp_extract_all("plan_xml", F.lit(CONVERSION), F.lit(0))

    def issue(element: Column) -> Column:
        text = F.regexp_extract(element, CONVERSION_ISSUE, 1)
        text = F.substring(text, F.lit(2), F.length(text) - 2)
        for entity, character in ENTITIES.items():
            text = F.replace(text, F.lit(entity), F.lit(character))
        return F.when(element.rlike(CONVERSION_ISSUE), text)

    found = query_stats.filter(F.col("plan_xml").contains("<PlanAffectingConvert")).withColumn("elements", elements).filter(F.size("elements") > 0)
    found = _user_statements(found.drop("plan_xml"))
    return top_n(found, ["server_name"], [F.col("logical_reads").desc(), F.col("statement_id")], n).select(
        "server_name", "statement_id", "database_name", "logical_reads", "executions",
        F.array_sort(F.array_distinct(F.array_compact(F.transform("elements", issue)))).alias("issues"),
        F.size("elements").alias("expressions"), "query_text", "rank")


def grant_spills(query_stats: DataFrame) -> DataFrame:
    """User statements that spilled to disk, with how well their memory grants fit.

    CRITICAL above 1,000 spills an execution, else WARN; graded by how far the
    ideal grant exceeds the one given.
    """
    def per_execution(value: Column) -> Column:
        return F.when(F.col("executions") != 0, exact_ratio(value, F.col("executions")))

    grant, ideal = F.col("grant_kb"), F.col("ideal_grant_kb")
    heavy = F.col("spills_per_execution") > 1000
    rows = _user_statements(query_stats.drop("plan_xml").filter("spills > 0")).withColumn(
        "spills_per_execution", F.floor(per_execution(F.col("spills"))).cast("long"))
    return top_n(rows, ["server_name"], [F.col("spills").desc(), F.col("statement_id")], None).select(
        "server_name", "statement_id", "database_name", "spills", "spills_per_execution",
        F.when(grant != 0, dec_round(exact_ratio(100 * F.col("used_grant_kb"), grant), 1)).alias("efficiency_pct"),
        F.when(F.col("executions") != 0, dec_round(exact_ratio(ideal - grant, 1024 * F.col("executions")), 2)).alias("deficit_mb"),
        F.when(heavy, "CRITICAL").otherwise("WARN").alias("severity"),
        first_match((heavy, "HEAVY"), (ideal > 2 * grant, "UNDER_HALF"), (10 * ideal > 12 * grant, "UNDERSIZED"), default="SPILLING").alias("grade"),
        "rank")


def plan_cache_health(cached_plans: DataFrame, warn_pct: float = 60.0) -> DataFrame:
    """Per server and plan type: plans, uses, MB and the share used once; WARN when most ad hoc plans are."""
    once = F.col("uses") == 1

    def mb(size: Column) -> Column:
        return dec_round(exact_ratio(F.coalesce(size, F.lit(0)), F.lit(1048576)), 1)

    rows = cached_plans.dropDuplicates(["server_name", "plan_number"]).groupBy("server_name", "plan_type").agg(
        F.count(F.lit(1)).alias("plans"), F.sum("uses").alias("total_uses"), F.count_if(once).alias("single_use"),
        mb(F.sum("size_bytes")).alias("total_mb"), mb(F.sum(F.when(once, F.col("size_bytes")))).alias("single_use_mb"))
    share = pct(F.col("single_use"), F.col("plans"), 1, 5)
    return rows.select("server_name", "plan_type", "plans", "total_uses", "single_use", share.alias("single_use_pct"), "total_mb",
                       "single_use_mb", F.when((F.col("plan_type") == "Adhoc") & (share > warn_pct), "WARN").otherwise("OK").alias("status"))
