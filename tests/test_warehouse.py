"""Tests for loading CSV files into typed tables."""

import csv
from random import Random

import pytest
from keepbook.sources.csv_files import read_csv, read_delivery, write_csv
from keepbook.sources.schemas import CUSTOMERS
from tests import rows
from tests.comparing import collect_by_key, max_partition_share, records
from tests.odd_book import EDGE_CASE_TEXT

# Synthetic test data: most of these records are deliberately invalid.
DELIVERY = {
    "price_plans": ['1,"Small, yearly",Team,100.00,10'],
    "customers": [
        '1,"Two\nlines ""Ltd""",2024-01-01,SMB,,"", Springfield ,North',
        "2,Twin,2024-01-01,SMB,,,,",
        "2,Other twin,2024-01-01,SMB,,,,",
        "3,,2024-01-01,SMB,,,,",
        "4,Undated,someday,SMB,,,,",
    ],
    "subscriptions": [
        "11,1,1,2024-01-01,,Active,10.50,0,Monthly,5",
        "12,2,1,2024-01-01,,Active,10.50,0,Monthly,5",
        "13,1,9,2024-01-01,,Active,10.50,0,Monthly,5",
        "14,1,1,2024-01-01,,active,10.50,0,Monthly,5",
    ],
    "invoices": ["21,1,2026-01-01,10.50,0,Paid,2026-01-01"] * 3 + ["22,1,2026-01-01"],
}


@pytest.mark.parametrize("line_feeds", [True, False])
def test_csv_round_trip_preserves_edge_case_text(spark, tmp_path, line_feeds):
    texts = [
        None,
        *EDGE_CASE_TEXT,
        "\r",
        "\n",
        "\r\n",
        '\\"',
        "\ufeffmark",
        "nul\0",
        "\0",
        '",',
    ]
    expected = {
        n: rows.customer(n, company_name=text, industry=text, state=text)
        for n, text in enumerate(texts)
        if line_feeds or "\n" not in (text or "")
    }
    path = str(tmp_path / "customers.csv")
    write_csv(spark.createDataFrame(list(expected.values()), CUSTOMERS.ddl), path)
    assert (
        collect_by_key(read_csv(spark, path, CUSTOMERS.ddl), "customer_id") == expected
    )
    assert (
        collect_by_key(
            read_delivery(spark, path, CUSTOMERS).drop("unparsed"), "customer_id"
        )
        == expected
    )


def test_read_delivery_preserves_values_in_crlf_records(spark, tmp_path):
    # Synthetic test data: the third record has an unescaped quote.
    (tmp_path / "customers.csv").write_bytes(
        b'\xef\xbb\xbfid,"name\r\nin full",c,d,e,f,g,h\r\n'
        b'1,"a\r\nb",2024-01-01,SMB,"\r\n\r\n","c\nd\re","",\r\n'
        b"\r\n"
        b'2,"""\r\n""",2024-01-01,SMB,,,,"x\r"\r\n'
        b'3,Disk 5",2024-01-01,SMB,,,,\r\n'
        b"4,Last,2024-01-01,SMB,,,,North"
    )
    rows_by_id = collect_by_key(
        read_delivery(spark, str(tmp_path / "customers.csv"), CUSTOMERS), "customer_id"
    )
    text_columns = [
        "company_name",
        "industry",
        "acquisition_channel",
        "city",
        "state",
        "unparsed",
    ]
    assert {
        n: [row[name] for name in text_columns] for n, row in rows_by_id.items()
    } == {
        1: ["a\r\nb", "\r\n\r\n", "c\nd\re", "", None, None],
        2: ['"\r\n"', None, None, None, "x\r", None],
        None: [None, None, None, None, None, '3,Disk 5",2024-01-01,SMB,,,,'],
        4: ["Last", None, None, None, "North", None],
    }


def test_multiline_csv_is_read_in_parallel_across_split_boundaries(spark, tmp_path):
    rng = Random(1)
    fragments = ['"', ",", "\n", "\r\n", "name", "\nplain line" * 40]
    names = {
        n: "".join(rng.choices(fragments, [9, 9, 9, 9, 9, 1], k=6)) for n in range(200)
    }
    with open(tmp_path / "customers.csv", "w", newline="") as file:
        csv_rows = [
            [n, name, "2024-01-01", "SMB", "", "", "", name]
            for n, name in names.items()
        ]
        csv.writer(file).writerows([CUSTOMERS.columns, *csv_rows])

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 400)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    customers_df = read_delivery(session, str(tmp_path / "customers.csv"), CUSTOMERS)
    assert {
        n: (row["company_name"], row["state"])
        for n, row in collect_by_key(customers_df, "customer_id").items()
    } == {n: (name, name) for n, name in names.items()}
    assert max_partition_share(customers_df) < 0.3
