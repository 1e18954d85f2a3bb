"""Tests for the audit's fast path, which skips per-key counts for valid tables."""

import pytest

from yardstar.model.table import ID, Table, optional, required
from yardstar.quality import audit
from yardstar.sources.warehouse import Warehouse

OWNERS = Table("test", "owners", ("id",), (required("sk", ID), required("id", ID)))
PETS = Table(
    "test", "pets", ("id",), (*OWNERS.fields, optional("owner", ID, refers_to=OWNERS))
)


@pytest.fixture(scope="module")
def warehouse(spark):
    warehouse = Warehouse(spark)
    warehouse.save(
        OWNERS,
        spark.sql("VALUES (1L, 1L), (63L, 2L), (70L, 3L), (70L, 4L), (71L, 5L)").toDF(
            "sk", "id"
        ),
    )
    return warehouse


def make_pets_df(spark, last_row):
    return spark.sql(f"VALUES (1L, 1L, 1L), (2L, -1L, NULL), {last_row}").toDF(
        *PETS.columns
    )


def test_valid_rows_skip_per_key_counts(spark, warehouse, monkeypatch):
    monkeypatch.setattr(audit, "raise_on", lambda *_: pytest.fail("counted"))
    audit.audit(warehouse, PETS, make_pets_df(spark, "(3, 65, 63)"))


@pytest.mark.parametrize(
    "last",
    [
        "(2, 3, 1)",
        "(3, -1, 1)",
        "(3, NULL, 1)",
        "(3, 3, 2)",
        "(3, 3, 70)",
        "(3, 3, 999)",
    ],
)
def test_single_violation_raises_integrity_error(spark, warehouse, last):
    with pytest.raises(audit.IntegrityError):
        audit.audit(warehouse, PETS, make_pets_df(spark, last))


def test_foreign_key_adjacent_to_duplicate_parent_key_is_valid(spark, warehouse):
    audit.audit(warehouse, PETS, make_pets_df(spark, "(3, 3, 71)"))
