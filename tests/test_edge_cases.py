"""Edge cases of loan jobs, on small rows with answers worked out by hand."""

from pyspark.sql import functions as F

from credspark.operators.network import fit_cpts, posterior
from credspark.operators.profiling import histogram
from credspark.session import store
from credspark.sources.loan_tables import SCHEMAS, read_table


def test_stored_tables_run_their_plan_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(1000).mapInArrow(count, "id long").groupBy(F.col("id") % 7).count()
    assert store(rows, "once").count() == 7
    assert seen.value == 1000


def test_histogram_bins_follow_their_own_edges(spark):
    values = [i / 50 for i in range(51)]
    rows = spark.createDataFrame([(v, 0) for v in values], "x double, TARGET int")
    found = histogram(rows, ["x"]).collect()
    for r in found:
        last = r["bin"] == 49
        inside = [v for v in values if r["bin_lo"] <= v and (v < r["bin_hi"] or last)]
        assert r["n"] == len(inside)
    assert sum(r["n"] for r in found) == 51


def test_csv_columns_are_found_by_name(spark, tmp_path):
    names = [f.name for f in SCHEMAS["applicant"] if f.name != "TARGET"][::-1]
    values = ["7" if n == "SK_ID_CURR" else "" for n in names]
    file = tmp_path / "applicant.csv"
    file.write_text(",".join([*names, "FURTHER"]) + "\n" + ",".join([*values, "x"]) + "\n")
    row = read_table(spark, str(file), "applicant", "csv").first()
    assert (row["SK_ID_CURR"], row["TARGET"]) == (7, None) and "FURTHER" not in row


def test_an_outcome_without_links_scores_its_prior(spark):
    rows = spark.createDataFrame([(i, "xy"[i % 2], "z", "Y" if i < 3 else "N") for i in range(12)],
                                 "SK_ID_CURR long, a string, b string, out string")
    tables = fit_cpts(rows, [("a", "b")], alpha=0.0, alone=["out"])
    scores = posterior(rows, tables, [("a", "b")], "out", "Y").collect()
    assert {round(r["score"], 12) for r in scores} == {0.25}
