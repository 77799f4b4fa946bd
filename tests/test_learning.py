"""The models detect injected errors and generalize to held-out rows without data leakage."""

from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, make_keyed_definition, settings
from tieout import Rules, compare
from tieout.jobs import learned
from tieout.jobs.backoffice import BackOffice
from tieout.jobs.backoffice_sql import LINES
from tieout.learning.linkage import RecordLinker
from tieout.learning.risk import RiskModel
from tieout.learning.root_causes import learn_root_causes
from tieout.learning.suggestions import suggest_rules


def write_transformed_tables(spark, tables, output_dir, **queries):
    """Write each named table's Spark SQL query over ``{t}`` to Parquet and return the directory."""
    for name, query in queries.items():
        source_df = BackOffice(spark, tables.folder).table(name)
        spark.sql(query, t=source_df).repartition(3).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def test_amount_conversion_matches_exact_least_squares(spark, odd):
    groups = odd.query("""
        SELECT l.currency, list([l.amount, r.amount]) AS pairs
        FROM lines_left l JOIN lines_right r USING (order_id, line_number)
        WHERE l.amount <> r.amount GROUP BY ALL""")
    actual = {
        row[0]: row
        for row in learned.learned_amount_conversion(spark, odd.folder).collect()
    }
    assert len(actual) == len(groups)
    for currency, pairs in groups:
        xs, ys = ([Fraction(value) for value in side] for side in zip(*pairs))
        n, row = len(pairs), actual[currency]
        sxx, sxy, syy = (
            sum(a * b for a, b in zip(us, vs)) - sum(us) * sum(vs) / n
            for us, vs in ((xs, xs), (xs, ys), (ys, ys))
        )
        assert row.pair_count == n
        assert row.slope == (pytest.approx(sxy / sxx, rel=1e-9) if sxx else None)
        assert row.r_squared == (
            pytest.approx(sxy * sxy / sxx / syy, rel=1e-9) if sxx and syy else None
        )
        tolerance = 1e-12 * float(max(map(abs, xs + ys)))
        intercept = sxx and pytest.approx(
            float((sum(ys) - sxy / sxx * sum(xs)) / n), abs=tolerance
        )
        assert row.intercept == (intercept if sxx else None)


@pytest.mark.parametrize("tables", ["medium", "large"], indirect=True)
def test_risk_model_has_high_auc_and_is_calibrated_on_held_out_rows(spark, tables):
    scored_pdf = (
        learned.learned_mismatch_risk(spark, tables.folder).where("held_out").toPandas()
    )
    positives = scored_pdf.is_exception.sum()
    negatives = (~scored_pdf.is_exception).sum()
    rank_sum = scored_pdf.risk.rank()[scored_pdf.is_exception].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (positives * negatives) >= 0.8
    assert scored_pdf.risk.mean() == pytest.approx(
        scored_pdf.is_exception.mean(), abs=0.03
    )


def test_risk_model_ignores_held_out_labels_and_can_be_reloaded(
    spark, medium, tmp_path
):
    def collect_risks(scored_df):
        return sorted(scored_df.select("order_id", "line_number", "risk").collect())

    expected = collect_risks(
        learned.learned_mismatch_risk(spark, medium.folder, str(tmp_path))
    )
    train_sql = "FROM {t} SELECT * WHERE order_id % 5 > 0"
    filtered_dir = write_transformed_tables(
        spark, medium, tmp_path, lines_left="FROM {t}", lines_right=train_sql
    )
    assert collect_risks(learned.learned_mismatch_risk(spark, filtered_dir)) == expected
    inference_df = BackOffice(spark, medium.folder).table("lines_left")
    assert (
        collect_risks(RiskModel.load(spark, tmp_path / "model").score(inference_df))
        == expected
    )


def test_every_edge_case_line_gets_label_and_risk_score(spark, odd):
    scored_df = learned.learned_mismatch_risk(spark, odd.folder)
    labels_sql = f"""WITH {LINES} SELECT order_id, line_number, order_id % 5 = 0 AS held_out,
        key_status <> 'matching' AS is_exception FROM lines WHERE l.here"""
    odd.assert_states(labels_sql, scored_df.drop("risk"))
    assert all(0 <= row.risk <= 1 for row in scored_df.collect())


@pytest.mark.parametrize("tables", ["medium", "large"], indirect=True)
def test_held_out_and_renumbered_customers_are_linked(spark, tables):
    links = {
        row[0]: row
        for row in learned.learned_record_linkage(spark, tables.folder).collect()
    }
    shared_ids = tables.query(
        "SELECT customer_id FROM crm_right SEMI JOIN crm_left USING (customer_id)"
    )
    held_out_pdf = pd.DataFrame(
        [links[n].asDict() for (n,) in shared_ids if links[n].held_out]
    )
    is_correct = held_out_pdf.customer_id == held_out_pdf.linked_customer_id
    assert (
        is_correct.mean() >= 0.98
        and (held_out_pdf.linked_customer_id.notna() & ~is_correct).mean() <= 0.002
    )
    renumbered = tables.query(
        """
        SELECT r.customer_id, min(l.customer_id) AS twin
        FROM (FROM crm_right ANTI JOIN crm_left USING (customer_id)) r
        JOIN crm_left l USING (full_name, opened_on) GROUP BY ALL HAVING count(*) = 1"""
    )
    assert (
        sum(links[new_id].linked_customer_id == old_id for new_id, old_id in renumbered)
        >= 0.95 * len(renumbered)
        > 0
    )


def test_linkage_ignores_held_out_customer_ids(spark, medium, tmp_path):
    def collect_links(data_dir):
        rows = learned.learned_record_linkage(spark, data_dir).collect()
        return {abs(row.customer_id): row[1:] for row in rows}

    renumber_expr = "if(customer_id % 5 = 0, -customer_id, customer_id) AS customer_id"
    right_sql = f"SELECT {renumber_expr}, * EXCEPT (customer_id) FROM {{t}}"
    renumbered_dir = write_transformed_tables(
        spark, medium, tmp_path, crm_left="FROM {t}", crm_right=right_sql
    )
    assert collect_links(renumbered_dir) == collect_links(medium.folder)


def test_linkage_returns_row_for_every_edge_case_customer(spark, odd):
    links_df = learned.learned_record_linkage(spark, odd.folder)
    odd.assert_states(
        "SELECT customer_id FROM crm_right", links_df.select("customer_id")
    )
    for row in links_df.collect():
        if row.linked_customer_id is None:
            assert row.confidence is None
        else:
            assert 0 <= row.confidence <= 1


def test_detects_injected_root_causes_and_ignores_noise(spark):
    left_df = spark.range(30_000).selectExpr(
        "id",
        "array('web', 'store', 'phone')[pmod(hash(id, 1), 3)] AS channel",
        "date_add(DATE '2025-01-01', pmod(hash(id, 2), 60)) AS day",
        "0 AS amount",
        "0 AS noisy",
    )
    right_df = left_df.where("day != '2025-01-10'").withColumns(
        {
            "amount": F.expr("int(channel = 'store' AND day >= '2025-02-01')"),
            "noisy": F.expr("int(pmod(hash(id, 3), 100) = 0)"),
        }
    )
    causes = learn_root_causes(
        compare(left_df, right_df, make_keyed_definition("id")), ["channel", "day"]
    ).collect()
    assert [(row.symptom, row.conditions) for row in causes] == [
        ("amount differs", "channel = 'store' and day >= 2025-02-01"),
        ("left_only", "day >= 2025-01-10 and day < 2025-01-11"),
    ]
    assert [row.symptom_rate for row in causes] == [1, 1] and 0.9 < causes[
        -1
    ].explained_share < 1
    assert causes[1].covered_keys == left_df.count() - right_df.count()


@pytest.fixture
def coded(spark):
    """Return a DataFrame with 60 codes of decreasing frequency and 500 products."""
    return spark.range(40_000).selectExpr(
        "id",
        "concat('C', int(61 - sqrt(pmod(hash(id, 1), 3600) + 1))) AS code",
        "pmod(hash(id, 2), 500) AS product",
        "pmod(hash(id, 3), 100) AS size",
        "pmod(hash(id, 4), 10) AS quantity",
        "0 AS amount",
    )


def test_root_causes_include_all_affected_rare_categories(coded):
    conditions = [*(f"code = 'C{n}'" for n in (35, 40, 45, 50, 55)), "product = '77'"]
    right_df = coded.withColumn("amount", F.expr(f"int({' OR '.join(conditions)})"))
    comparison = compare(coded, right_df, make_keyed_definition("id"))
    columns = ["code", "product", "size"]
    causes = learn_root_causes(comparison, columns, categories=["product"]).collect()
    assert [row.conditions for row in causes] == conditions and causes[
        -1
    ].explained_share == 1
    assert (
        learn_root_causes(comparison, columns, 2, ["product"]).collect() == causes[:2]
    )


def test_risk_model_flags_rare_code_and_single_product(coded):
    labeled_df = coded.withColumn(
        "is_exception", F.expr("code = 'C45' OR product = 77")
    )
    model = RiskModel.fit(
        labeled_df, ["code", "product", "size", "quantity"], categories=["product"]
    )
    assert model.score(labeled_df).where("(risk > 0.5) != is_exception").count() <= 5


def test_records_with_same_name_are_linked_by_other_columns(spark):
    # Half of the rows share one name, and no other single column identifies them uniquely.
    name_expr = "if(id < 400, 'Kim', md5(string(id DIV 2))) AS name"
    other_exprs = ("id % 20 AS branch", "id DIV 20 AS balance", "id % 37 AS code")
    left_df = spark.range(800).selectExpr("id", name_expr, *other_exprs)
    linker = RecordLinker(left_df, left_df, "id", ["name", "branch", "balance", "code"])
    links_df = linker.link(linker.fit(F.lit(True)), ["name"])
    assert_rows_equal(links_df.select("id", "linked_id"), [(n, n) for n in range(800)])


def test_linkage_is_independent_of_partition_count(spark, medium):
    results = []
    for num_partitions in ("4", "13"):
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            results.append(
                set(learned.learned_record_linkage(spark, medium.folder).collect())
            )
    assert results[0] == results[1]


def test_top_root_causes_explain_most_line_exceptions(spark, medium):
    causes = learned.learned_root_causes(spark, medium.folder).collect()
    assert len(causes) <= 12 and causes[-1].explained_share > 0.6


def test_suggested_rules_suppress_noise_and_keep_real_differences(spark):
    left_df = spark.range(1000).selectExpr(
        "id", "'Name' AS name", "500D + id AS amount", "id AS stamp", "0 AS kept"
    )
    right_df = left_df.selectExpr(
        "id",
        "CASE WHEN id < 10 THEN 'Other' WHEN id % 3 = 0 THEN 'Name ' ELSE name END AS name",
        "amount + CASE WHEN id >= 990 THEN 7 WHEN id % 2 = 0 THEN 4e-4 ELSE 0 END AS amount",
        "stamp + 1 AS stamp",
        "kept",
    )
    result = suggest_rules(compare(left_df, right_df, make_keyed_definition("id")))
    assert result.definition.rules == Rules(True, True, 0.001)
    assert result.definition.exclude_columns == ("stamp",)
    assert (
        compare(left_df, right_df, result.definition).summary().first().changed_rows
        == 20
    )
    assert result.suggestions[-1].differences_kept == 20
    no_diff_result = suggest_rules(
        compare(left_df, left_df, make_keyed_definition("id"))
    )
    assert no_diff_result.definition.rules == Rules(False, True, None)


def test_rule_suggestions_for_customer_tables(spark, medium, odd):
    suggestions = learned.learned_rule_suggestions(spark, medium.folder).collect()
    actual = {row.setting: row.suggested_value for row in suggestions}
    assert 0.0001 <= float(actual.pop("rules.numeric_tolerance")) <= 0.01
    assert actual == {
        "rules.trim_strings": "true",
        "rules.case_sensitive": "false",
        "exclude_columns": "last_updated_at",
    }
    assert learned.learned_rule_suggestions(spark, odd.folder).count() >= 3
    assert learned.learned_root_causes(spark, odd.folder).count() <= 12
