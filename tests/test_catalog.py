"""Published tables: replaced contents, the reports on them, and partitions left unread."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest

from cargoledger.plans import delivery
from cargoledger.plans.ledger_export import ar_invoice_lines
from cargoledger.sources.catalog import publish_catalog_tables
from cargoledger.sources.tables import Database, Tables


@pytest.fixture(scope="module")
def database(spark, odd, tmp_path_factory):
    name = f"ledger_{uuid.uuid4().hex}"
    folder = str(tmp_path_factory.mktemp("database"))
    first = publish_catalog_tables(spark, odd, name, folder).collect()
    assert Counter(first) == Counter(publish_catalog_tables(spark, odd, name, folder).collect())
    return Database(name)


@pytest.mark.parametrize("report", list(delivery.REPORTS))
def test_reports_from_the_database_equal_those_from_the_folder(spark, odd, database, report):
    from_folder, from_database = (Counter(delivery.REPORTS[report](Tables(spark, place)).collect()) for place in (odd, database))
    assert from_folder == from_database


def test_one_companys_ledger_leaves_other_partitions_unread(spark, database, capsys):
    ar_invoice_lines(Tables(spark, database)).explain("formatted")
    scan = next(line for line in capsys.readouterr().out.splitlines() if "PartitionFilters" in line and "part_company" in line)
    assert "part_ledger" in scan and "= AR" in scan


def test_tables_of_others_are_not_replaced(spark, odd, tmp_path):
    name = f"theirs_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}'")
    spark.range(3).write.saveAsTable(f"{name}.job_shipment")
    with pytest.raises(ValueError):
        publish_catalog_tables(spark, odd, name)
    assert spark.table(f"{name}.job_shipment").count() == 3
