"""Detail tables against their reference SQL, on a generated size and the odd tables."""

import pytest

from tutorlake.plans import detail, specs
from helpers import assert_same_rows, data_dir, duckdb_over

SIZES = ["sf0.01", "odd"]


@pytest.mark.parametrize("size", SIZES)
@pytest.mark.parametrize("name", sorted(specs.SPECS))
def test_detail_table(spark, size, name):
    folder = data_dir(size)
    con = duckdb_over(folder)
    df = detail.detail_table(spark, folder, specs.SPECS[name])
    assert_same_rows(df, con, detail.DETAIL_SQL[name], columns=specs.SPECS[name].columns)


@pytest.mark.parametrize("size", SIZES)
def test_object_lines(spark, size):
    folder = data_dir(size)
    con = duckdb_over(folder)
    assert_same_rows(detail.object_lines(spark, folder), con, detail.OBJECT_LINES_SQL)
