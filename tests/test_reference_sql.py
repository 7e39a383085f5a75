"""Each job with a reference statement returns exactly what DuckDB computes from the same
tables, on the small scale and on the table copy with nulls, repeats and odd keys."""

import pytest

from conftest import assert_rows_equal, duck
from credspark.plans import catalog
from credspark.plans.catalog_sql import statements

KEYS = {
    "installment_summary": ["SK_ID_CURR"], "utilization_summary": ["SK_ID_CURR"],
    "delinquency_summary": ["SK_ID_CURR"], "bureau_summary": ["SK_ID_CURR"],
    "prior_application_summary": ["SK_ID_CURR"], "outcome_label": ["SK_ID_CURR"],
    "union_applications": ["SK_ID_CURR"], "base_rate": ["labelled"],
    "distinct_count": ["column_name"], "null_profile": ["table_name", "column_name"],
    "value_counts": ["column_name", "value"], "describe_by_outcome": ["column_name", "target"],
    "employment_median_impute": ["SK_ID_CURR"], "standardize": ["SK_ID_CURR"],
    "ext_source_knn_impute": ["SK_ID_CURR"], "applicant_risk_bands": ["SK_ID_CURR"],
    "application_recodes": ["SK_ID_CURR"], "quantile_bands": ["SK_ID_CURR"],
    "application_features": ["SK_ID_CURR"], "repayment_bands": ["SK_ID_CURR"],
    "bureau_bands": ["SK_ID_CURR"], "bureau_quantile_bands": ["SK_ID_CURR"],
    "model_table": ["SK_ID_CURR"], "woe_table": ["feature", "state"], "feature_iv": ["feature"],
    "payment_history_woe": ["state"], "screen_categoricals": ["candidate"],
    "rate_by_category": ["column_name", "value"], "attribute_edges": ["SK_ID_CURR", "hub_type"],
    "hub_rates": ["hub_type", "hub"], "graph_features": ["SK_ID_CURR"], "peer_rate": ["SK_ID_CURR"],
    "graph_summary": ["SK_ID_CURR"],
}


@pytest.mark.parametrize("name", sorted(statements()))
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, name, scale, request):
    folder = request.getfixturevalue(scale)
    got = getattr(catalog, name)(spark, folder).collect()
    want = duck(folder, statements()[name])
    assert len(got) == len(want)
    assert_rows_equal(got, want, KEYS[name], places=8)
