"""Back-office jobs against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from ovenbook.operators import maintenance as m
from ovenbook.plans import backoffice
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_over

CASES = [
    (backoffice.validate_products, m.VALIDATE_PRODUCTS_SQL),
    (backoffice.flag_duplicate_products, m.FLAG_DUPLICATE_PRODUCTS_SQL),
    (backoffice.normalize_products, m.NORMALIZE_PRODUCTS_SQL),
    (backoffice.insert_products, m.INSERT_PRODUCTS_SQL),
    (backoffice.update_products, m.UPDATE_PRODUCTS_SQL),
    (backoffice.delete_products, m.DELETE_PRODUCTS_SQL),
    (backoffice.validate_users, m.VALIDATE_USERS_SQL),
    (backoffice.insert_users, m.INSERT_USERS_SQL),
    (backoffice.update_users, m.UPDATE_USERS_SQL),
    (backoffice.delete_users, m.DELETE_USERS_SQL),
    (backoffice.insert_categories, m.INSERT_CATEGORIES_SQL),
    (backoffice.rename_categories, m.RENAME_CATEGORIES_SQL),
    (backoffice.relabel_products, m.RELABEL_PRODUCTS_SQL),
    (backoffice.delete_categories, m.DELETE_CATEGORIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_backoffice_job_matches_reference_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck_over(folder), sql)
