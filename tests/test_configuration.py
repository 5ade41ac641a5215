"""Saved configurations: what is refused, how they are merged and what they change."""

import json
from tablesleuth.plans import jobs


def test_reanalysis_shows_what_a_configuration_changes(spark, sf_small, tmp_path):
    saved = tmp_path / "saved.json"
    saved.write_text(json.dumps({"column_overrides": {"payments.paid_at": {"role": "event_time"}, "stores.none": {"role": "measure"}},
                                 "constraints": [{"name": "r", "type": "column_range", "table_pattern": "stores", "column_pattern": "store_id",
                                                  "min": -2, "max": -1}]}))
    found = {r["table"]: r for r in jobs.reanalyze_with_configuration(spark, sf_small, str(saved)).collect()}
    usual = {r["table"]: r["quality_score"] for r in jobs.table_quality(spark, sf_small).collect()}
    assert {t: r["quality_score_before"] for t, r in found.items()} == usual
    assert (found["payments"]["event_time_columns_before"], found["payments"]["event_time_columns_after"]) == (0, 1)
    assert [t for t, r in found.items() if r["violations_after"]] == ["stores"]
    assert all(r["quality_score_before"] == r["quality_score_after"] for t, r in found.items() if t != "payments")
    saved.write_text('{"constraints": 5}')
    assert jobs.reanalyze_with_configuration(spark, sf_small, str(saved)).count() == 0
