"""Tests for database publishing, using a database embedded in the Spark process."""

from datetime import date
from decimal import Decimal

import pytest
from forecourt.schema import POPULATION, TANK_FACT, WAREHOUSE_TABLES
from forecourt.storage.database import Dialect

STATES = [("SP", " São Paulo\xa0", "Sudeste", 2**40)]


def tank_row(tag: str, uf: str | None = "SP") -> tuple:
    string_values = (
        'it\'s "\U0001f6e2"\n' * 40,
        uf,
        None,
        "",
        None,
        None,
        None,
        "ETANOL",
    )
    return (
        "00000900000100",
        "7",
        tag,
        date(2024, 2, 29),
        *string_values,
        Decimal("-2.35"),
        True,
    )


def test_default_ddl_has_declared_widths_and_only_enforced_keys():
    create_sql, _, *constraints = (
        sql for sql in Dialect().recreate(TANK_FACT, "staged") if "INDEX" not in sql
    )
    assert (
        "tag varchar(100) NOT NULL" in create_sql
        and "tancagem_m3 decimal(14,2)," in create_sql
    )
    assert [constraint.partition(" ADD ")[2] for constraint in constraints] == [
        "PRIMARY KEY (cnpj, cod_instalacao, tag)",
        "FOREIGN KEY (uf) REFERENCES dim_populacao_uf (uf)",
    ]


def test_default_ddl_creates_indexes_and_drops_dependent_views():
    indexes = [
        sql
        for table in WAREHOUSE_TABLES
        for sql in Dialect().recreate(table, "staged")
        if "INDEX" in sql
    ]
    assert len({sql.split()[2] for sql in indexes}) == 16
    assert "CREATE INDEX dim_postos_by_bandeira ON dim_postos (bandeira)" in indexes
    assert Dialect().drop(TANK_FACT) == "DROP TABLE fct_tancagem_tanques CASCADE"
