from datetime import date

from orderloom.modelled.seeds import load_seeds
from orderloom.sources.store import TableStore
from tests.support import collect_sorted_rows


def test_seed_schema_is_inferred_from_all_rows(spark, tmp_path):
    header = "count,unit.price,day,code,note\n"
    typical_row = '1,2,2026-01-31,7,""\n'
    (tmp_path / "stock.csv").write_text(
        header + typical_row * 5_000 + " -4 ,2.50,, x7 ,\n"
    )
    store = TableStore(spark, f"{tmp_path}/store")
    for _ in range(2):
        assert load_seeds(store, str(tmp_path)) == ["stock"]
    stock_df = store.read("stock")
    assert [dtype for _, dtype in stock_df.dtypes] == [
        "bigint",
        "double",
        "date",
        "string",
        "string",
    ]
    assert (
        collect_sorted_rows(stock_df)
        == [(-4, 2.5, None, " x7 ", None)]
        + [(1, 2.0, date(2026, 1, 31), "7", None)] * 5_000
    )
