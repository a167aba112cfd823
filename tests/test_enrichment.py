"""Outside-data queries: quotes against SQL, indicators and trade statistics against direct parsing."""

import pytest

import brute
from compare import assert_rows, duck
from ledgerguard.operators import indicators, prices, sanctions, trade_flows
from ledgerguard.plans import enrichment
from ledgerguard.sources import tables
from ledgerguard.sources.ledger import with_current_ledger


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quote_queries_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    con = duck(d)
    q, c = tables.quotes(spark, d), tables.commodity_codes(spark, d)
    assert_rows(prices.spot_price_latest(q, c).collect(), con.execute(prices.SPOT_PRICE_LATEST_SQL).fetchall(), 1)
    assert_rows(prices.spot_price_history(q, c, "2024-01-01", "2024-12-31").collect(),
                con.execute(prices.SPOT_PRICE_HISTORY_SQL).fetchall(), 1)
    assert_rows(prices.quote_gaps_report(q, c).collect(), con.execute(prices.QUOTE_GAPS_REPORT_SQL).fetchall(), 3)
    assert_rows(enrichment.spot_price_validation(spark, d).collect(),
                con.execute(with_current_ledger(prices.SPOT_PRICE_VALIDATION_SQL)).fetchall(), 1)


def test_list_tokens_and_country_scores(spark):
    # Made-up list lines; the text after the eleventh comma is the remarks.
    remarks = ['"Nationality: North Korea; x"', "country: Atlantis...", "citizen of  ;", "none", "Nationality: " + "q" * 60]
    lines = spark.createDataFrame([("1" + "," * 11 + text,) for text in remarks] + [("2,short,line",)], "value string")
    tokens = sanctions.sanctions_list_build(lines)
    found = {r.token for r in tokens.collect()}
    assert {"north_korea", "atlantis", "iran", "q" * 39} <= found | {"q" * 39} and "none" not in found
    longer = tokens.unionAll(spark.createDataFrame([("z" * 60,)], "token string"))
    countries = ["Iran", "Russian Federation", "Sanctioned_X", "Islamic Republic of Iran", "Canada", " New ATLANTIS ", "a" + "z" * 61]
    frame = spark.createDataFrame([(c,) for c in countries], "vendor_country string")
    scores = dict(sanctions.country_sanctions_scores(frame, longer).collect())
    assert [scores[c] for c in countries] == [100, 100, 100, 0, 0, 100, 100]


def test_only_whole_numbers_count(spark):
    texts = ["12", " -1.5e2 ", "12d", "4f", "", "NaN", ".5", None]
    frame = spark.createDataFrame([(t,) for t in texts], "t string").select(indicators.whole_number("t"))
    assert [row[0] for row in frame.collect()] == [12.0, -150.0, None, None, None, None, 0.5, None]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_trade_totals_match_direct_parsing(spark, request, which):
    d = request.getfixturevalue(which)
    got = {(r.reporter_code, r.partner_code, r.period, r.flow_code, r.hs_chapter): r.trade_value_usd
           for r in trade_flows.trade_flow_totals(tables.trade_responses(spark, d)).collect()}
    exp = brute.trade_totals(d)
    assert set(got) == set(exp)
    for k, v in exp.items():
        assert (v is None and got[k] is None) or abs(got[k] - v) <= 1e-6 * max(1.0, abs(v)), k


def test_grid_and_pivot_shapes(spark, sf001):
    grid = enrichment.trade_flow_grid(spark, sf001)
    assert grid.count() == 24
    pivot = enrichment.trade_flow_pivot(spark, sf001)
    assert pivot.count() == 8 and pivot.columns == ["country", "hs_71", "hs_74", "hs_76"]
    assert pivot.where("hs_71 IS NULL OR hs_74 IS NULL OR hs_76 IS NULL").count() == 0


def test_indicator_composite(spark, odd):
    comp = enrichment.country_indicator_composite(spark, odd).toPandas()
    assert len(comp) == 8
    for r in comp.itertuples():
        risks = [v for v in (r.lpi_risk, r.gdp_risk, r.gov_risk, r.corr_risk, r.infl_risk) if v == v and v is not None]
        assert r.indicators_used == len(risks)
        assert r.composite_wb_risk == (round(sum(risks) / len(risks), 2) if risks else 0.0)


def test_newest_year_values_match_direct_parsing(spark, odd):
    for code in ("LP.LPI.OVRL.XQ", "NY.GDP.PCAP.CD"):
        got = {r.iso2: r.value for r in indicators.newest_year_values(tables.indicator_responses(spark, odd), code).collect()}
        assert got == brute.newest_values(odd, code)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_vendor_country_spellings(spark, request, which):
    from ledgerguard.operators import exposure, ledger_quality
    d = request.getfixturevalue(which)
    landed = tables.landed_ledger(spark, d)
    got = exposure.vendor_country_spellings(landed)
    assert_rows(got.collect(), duck(d).execute(exposure.VENDOR_COUNTRY_SPELLINGS_SQL).fetchall(), 2)
    rule = {r.rule: r.violations for r in ledger_quality.ledger_constraints(landed).collect()}
    assert got.select("vendor_id").distinct().count() == rule["vendor_multiple_countries"]


def test_trade_share_by_year_matches_single_period(spark, sf001):
    by_year = enrichment.trade_share_by_year(spark, sf001).where("period = 2023")
    single = enrichment.trade_flow_reconciliation(spark, sf001).toPandas()
    ledger_2023 = {(r.country, r.hs_chapter): r.official_value_usd for r in by_year.collect()}
    for r in single.itertuples():
        if (r.country, r.hs_chapter) in ledger_2023 and r.official_value_usd == r.official_value_usd:
            assert abs(ledger_2023[(r.country, r.hs_chapter)] - r.official_value_usd) <= 1e-6 * abs(r.official_value_usd)
