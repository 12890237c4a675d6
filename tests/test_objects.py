"""Reports over collected server objects, on small rows made for one rule each."""

from fleetlens.operators import features, security, workload


def test_target_names_are_split_from_the_right(spark):
    schema = "server_name string, database_name string, schema_name string, object_name string, object_type string, target string"
    targets = {"far": ("VIEW", "[hq].[ledger].[dbo].[accounts]"), "dots": ("VIEW", "[my.db].[dbo].[a.b]]c]"), "own": ("VIEW", "[sales].[dbo].[t]"),
               "case": ("VIEW", "[Sales].[dbo].[t]"), "near": ("SYNONYM", "[dbo].[t]"), "alias": ("SYNONYM", "[sales].[dbo].[t]"), "plain": ("VIEW", "[t]")}
    rows = [("s", "sales", "dbo", name, kind, target) for name, (kind, target) in targets.items()]
    got = {r.object_name: tuple(r)[5:] for r in features.cross_database_edges(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"far": ("hq", "ledger", "dbo", "accounts"), "dots": (None, "my.db", "dbo", "a.b]c"), "case": (None, "Sales", "dbo", "t"),
                   "alias": (None, "sales", "dbo", "t")}


def test_groups_covered_by_different_specifications(spark):
    servers = spark.createDataFrame([("s",), ("t",), ("t",)], "server_name string")
    audits = spark.createDataFrame(
        [("s", "a1", True, "x", True, ["G1"]), ("s", "a2", False, "y", True, ["G2"]), ("s", "a3", True, "z", False, ["G3"]), ("s", "a4", None, None, None, None)],
        "server_name string, audit_name string, is_started boolean, specification_name string, specification_enabled boolean, action_groups array<string>")
    got = {tuple(r) for r in security.audit_gaps(servers, audits, {"G1": "HIGH", "G2": "HIGH", "G3": "MEDIUM"}).collect()}
    assert got == {("s", "MISSING_GROUP", "G3", "MEDIUM"), ("s", "STOPPED_AUDIT", "a2", "WARN"), ("s", "DISABLED_SPECIFICATION", "z", "WARN"),
                   ("t", "NO_AUDIT", None, "CRITICAL"), *{("t", "MISSING_GROUP", g, s) for g, s in (("G1", "HIGH"), ("G2", "HIGH"), ("G3", "MEDIUM"))}}


def test_conversions_are_counted_in_any_attribute_order(spark):
    plans = {1: """<Plan><PlanAffectingConvert Expression="a > b" ConvertIssue='Seek &quot;Plan&quot;'/><PlanAffectingConvert ConvertIssue="Cardinality" /></Plan>""",
             2: '<PlanAffectingConvert ConvertIssue="Seek Plan"></PlanAffectingConvert><PlanAffectingConvert ConvertIssue="Seek Plan"/><cut',
             3: "<PlanAffectingConverter/>", 4: None, 5: "<Plan/>"}
    rows = [("s", i, "db", 100 - i, 1, "q", plan) for i, plan in plans.items()] + [("s", 9, "msdb", 1, 1, "q", plans[1])]
    stats = spark.createDataFrame(rows, "server_name string, statement_id long, database_name string, logical_reads long, executions long, "
                                        "query_text string, plan_xml string")
    got = [(r.statement_id, r.issues, r.expressions, r["rank"]) for r in workload.implicit_conversions(stats).orderBy("rank").collect()]
    assert got == [(1, ["Cardinality", 'Seek "Plan"'], 2, 1), (2, ["Seek Plan"], 2, 2)]
