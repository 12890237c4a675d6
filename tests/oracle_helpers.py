from fleetlens.testing.compare import diff_rows, duckdb_rows, spark_rows


def assert_matches_sql(df, root, sql, digits=6):
    cols, got = spark_rows(df)
    ocols, want = duckdb_rows(root, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in ocols], (cols, ocols)
    extra, missing = diff_rows(got, want, digits)
    assert not extra and not missing, (
        f"{len(got)} vs {len(want)} rows; extra {list(extra)[:5]}; missing {list(missing)[:5]}")
    return got
