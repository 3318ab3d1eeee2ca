import pytest

from tablewright.plans import api, quotes, sales, text, trade
from tests.oracle import assert_matches, duck_rows

CASES = [
    (quotes.quote_daily_change_job, quotes.QUOTE_DAILY_CHANGE_SQL),
    (quotes.quote_moving_average_5d_job, quotes.QUOTE_MOVING_AVERAGE_5D_SQL),
    (quotes.quote_trend_runs_job, quotes.QUOTE_TREND_RUNS_SQL),
    (quotes.quote_prices_long_job, quotes.QUOTE_PRICES_LONG_SQL),
    (quotes.quotes_with_company_name_job, quotes.QUOTES_WITH_COMPANY_NAME_SQL),
    (sales.sales_messages_decoded_job, sales.SALES_MESSAGES_DECODED_SQL),
    (text.word_count_raw_job, text.WORD_COUNT_RAW_SQL),
    (text.word_count_normalized_job, text.WORD_COUNT_NORMALIZED_SQL),
    (trade.nation_trade_pairs_job, trade.NATION_TRADE_PAIRS_SQL),
    (trade.nation_trade_counts_job, trade.NATION_TRADE_COUNTS_SQL),
    (trade.lineitem_discount_exact_job, trade.LINEITEM_DISCOUNT_EXACT_SQL),
    (trade.customer_grade_by_event_average_job, trade.CUSTOMER_GRADE_BY_EVENT_AVERAGE_SQL),
    (trade.user_session_span_average_job, trade.USER_SESSION_SPAN_AVERAGE_SQL),
    (trade.conversation_turn_swap_job, trade.CONVERSATION_TURN_SWAP_SQL),
    (api.api_results_flattened_job, api.API_RESULTS_FLATTENED_SQL),
    (api.rest_makes_ingest_job, api.REST_MAKES_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_sales_batch_totals(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    valid = sales.valid_sales(sales._messages(spark, data_dir))
    assert_matches(sales.country_running_totals(valid), data_dir, sales.SALES_COUNTRY_RUNNING_TOTALS_SQL)
    assert_matches(sales.country_hourly_totals(valid), data_dir, sales.SALES_COUNTRY_HOURLY_TOTALS_SQL)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_frequent_countries_cover_exact(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = [r.country for r in sales.frequent_countries_approx_job(spark, data_dir).collect()]
    _, exact = duck_rows(data_dir, sales.FREQUENT_COUNTRIES_EXACT_SQL)
    assert len(got) == len(set(got))
    assert {r[0] for r in exact} <= set(got)


def test_capitalize_words(spark, odd):
    rows = quotes.company_name_capitalized_job(spark, odd).collect()
    for r in rows:
        assert len(r.capitalized) == len(r.company_name)
        words_in, words_out = r.company_name.split(" "), r.capitalized.split(" ")
        assert [w[:1].upper() + w[1:] for w in words_in] == words_out


ADDED = [
    (trade.order_rolling_monthly_average_job, trade.ORDER_ROLLING_MONTHLY_AVERAGE_SQL),
    (trade.order_priority_status_pivot_job, trade.ORDER_PRIORITY_STATUS_PIVOT_SQL),
    (trade.event_type_runs_job, trade.EVENT_TYPE_RUNS_SQL),
    (trade.lineitem_quantity_stats_job, trade.LINEITEM_QUANTITY_STATS_SQL),
    (trade.user_first_last_event_job, trade.USER_FIRST_LAST_EVENT_SQL),
]


@pytest.mark.parametrize("job,sql", ADDED, ids=[c[0].__name__ for c in ADDED])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_added_reports_match_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, data_dir), data_dir, sql)


MORE = [
    (trade.lineitem_flag_status_summary_job, trade.LINEITEM_FLAG_STATUS_SUMMARY_SQL),
    (trade.order_line_quantities_job, trade.ORDER_LINE_QUANTITIES_SQL),
    (trade.nations_per_region_job, trade.NATIONS_PER_REGION_SQL),
    (trade.frequent_event_types_job, trade.FREQUENT_EVENT_TYPES_SQL),
    (trade.brand_name_words_job, trade.BRAND_NAME_WORDS_SQL),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_more_reports_match_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, data_dir), data_dir, sql)
