"""Test the landing file readers against Python's csv module. File contents written here are synthetic."""

import csv
import io
import random
import re
import zipfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from forecourt.errors import LayoutError, MissingInputError
from forecourt.jobs.refresh import landing_to_warehouse
from forecourt.quality.deliveries import header_drift
from forecourt.schema import DISTRIBUTORS, POPULATION, PRODUCTS, STATIONS, TANKS
from forecourt.sources import catalog, landing
from forecourt.sources.catalog import FileLayout, Source
from forecourt.sources.raw import read_source
from forecourt.vocabulary import MISSING_TOKENS
from tests.comparing import assert_same_rows
from tests.made_up import cnpj

READERS = {
    landing.read_station_files: catalog.STATION_REGISTRY,
    landing.read_distributor_files: catalog.DISTRIBUTOR_REGISTRY,
    landing.read_tank_files: catalog.TANK_SNAPSHOTS,
    landing.read_product_files: catalog.STATION_PRODUCTS,
}


def write_landing_files(folder: Path, files: dict[str, bytes]) -> str:
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


def read_archived_files(folder: str) -> dict[str, bytes]:
    return {
        row["caminho"]: row["conteudo"]
        for row in pq.read_table(f"{folder}/{landing.ARCHIVE}").to_pylist()
    }


def encode(layout: FileLayout, records: list[list], **dialect) -> bytes:
    buffer = io.StringIO(
        'Report "unclosed\n\n;;\r\nof today\n' if layout.report_lines else "",
        newline="",
    )
    buffer.seek(0, io.SEEK_END)
    csv.writer(buffer, delimiter=layout.separator, **dialect).writerows(records)
    return buffer.getvalue().encode(layout.encoding)


def parse_files(
    files: dict[str, bytes], layout: FileLayout
) -> dict[str, list[list[str]]]:
    parsed = {}
    for path, content in files.items():
        if path.startswith(f"{layout.folder}/") and path.endswith(".csv"):
            lines = io.StringIO(
                content.decode(layout.encoding).removeprefix("\ufeff"), newline=""
            ).readlines()
            parsed[path] = list(
                filter(
                    None,
                    csv.reader(
                        lines[layout.report_lines :], delimiter=layout.separator
                    ),
                )
            )
    return parsed


def expected_rows(
    files: dict[str, bytes], source: Source, columns: list[str]
) -> list[tuple]:
    rows = []
    for path, records in parse_files(files, source.layout).items():
        for record in records[1:]:
            fields = dict(
                zip(records[0] if source.layout.headers else source.columns, record)
            )
            values = map(fields.get, source.layout.headers or source.columns)
            row = {
                name: None if value in MISSING_TOKENS else value
                for name, value in zip(source.columns, values)
            }
            row |= {"caminho": path, "arquivo_origem": path.rpartition("/")[2]}
            rows.append(tuple(row[name] for name in columns))
    return rows


def generate_edge_case_files(source: Source) -> dict[str, bytes]:
    """Generate files with shuffled and extra columns, short records, blank lines and special characters."""
    rng = random.Random(7)
    layout = source.layout
    files = {}
    tokens = [
        '"',
        '""',
        ",",
        ";",
        "\n",
        "\r\n",
        "\\",
        " ",
        "\t",
        "a",
        "ção",
        "–",
        "“x”",
        "#",
        "$1",
        "NA",
        "007",
    ]
    for i in range(12):
        header = [*(layout.headers or source.columns), *['Extra; "x"'] * (i % 2)]
        rng.shuffle(header)
        records = [header]
        for _ in range(i * 3):
            field_count = rng.choice([0, 2, len(header), len(header), len(header)])
            records.append(
                [
                    "".join(rng.choices(tokens, k=rng.randrange(4)))
                    for _ in range(field_count)
                ]
            )
        quoting = csv.QUOTE_ALL if i % 4 == 0 else csv.QUOTE_MINIMAL
        content = encode(
            layout, records, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        )
        bom = (
            b"\xef\xbb\xbf" if i % 3 == 0 and layout.encoding == catalog.UTF_8 else b""
        )
        files[f"{layout.folder}/20{i % 2}/nested é%/part {i}.csv"] = bom + content
    for name in (
        "_b.csv",
        "20/.c.csv",
        "_late/d.csv",
        "_k=v/_e.csv",
        ".x/xx/f.csv",
        "_metadata.csv",
    ):
        files[f"{layout.folder}/{name}"] = content
    empty_or_ignored_files = {
        "void.csv": b"",
        "old.csv.bak": b"x\nx",
        "notes.txt": b"x\nx",
    }
    return files | {
        f"{layout.folder}/{name}": content
        for name, content in empty_or_ignored_files.items()
    }


@pytest.mark.parametrize("reader", READERS)
def test_reads_archived_files(spark, medium, reader):
    df = reader(spark, medium)
    assert_same_rows(
        df.collect(),
        expected_rows(read_archived_files(medium), READERS[reader], df.columns),
    )


@pytest.mark.parametrize("reader", READERS)
def test_reads_edge_case_files_from_folder(spark, tmp_path, reader):
    files = generate_edge_case_files(READERS[reader])
    df = reader(spark, write_landing_files(tmp_path, files))
    assert_same_rows(df.collect(), expected_rows(files, READERS[reader], df.columns))


def test_tank_reader_handles_unescaped_quotes_long_fields_and_missing_columns(
    spark, tmp_path
):
    long_text = 'x""\n' * 50_000
    content = f'Tag,Uf\n3" pipe,SP\n"{long_text}",RJ\nlast,'.encode()
    rows = landing.read_tank_files(
        spark, write_landing_files(tmp_path, {"tancagem/a.csv": content})
    ).collect()
    expected = [
        ('3" pipe', "SP", None),
        (long_text.replace('""', '"'), "RJ", None),
        ("last", None, None),
    ]
    assert [(row.tag, row.uf, row.cnpj) for row in rows] == expected


def test_missing_column_error_names_column_and_file(spark, tmp_path):
    layout = catalog.STATION_REGISTRY.layout
    files = {
        "postos/ok.csv": encode(layout, [layout.headers]),
        "postos/bad.csv": encode(layout, [layout.headers[1:]]),
    }
    with pytest.raises(LayoutError, match=r"'CODIGOISIMP' \(first in postos/bad.csv\)"):
        landing.read_station_files(spark, write_landing_files(tmp_path, files))


@pytest.mark.parametrize("reader", READERS)
def test_raises_when_no_input_files_exist(spark, tmp_path, reader):
    with pytest.raises(MissingInputError, match=READERS[reader].layout.folder):
        reader(spark, write_landing_files(tmp_path, {"tancagem/notes.txt": b"x"}))


def test_reads_sheet_split_across_xlsx_and_csv(spark, tmp_path):
    members = {
        "workbook.xml": '<workbook xmlns:r="r"><sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>',
        "_rels/workbook.xml.rels": '<R><Relationship Id="a" Target="x"/><Relationship Id="b" Target="s/2.xml"/></R>',
        "sharedStrings.xml": '<sst xmlns="m"><si><t>Nº</t></si>'
        "<si><r><t>GÁS </t></r><r><t>&amp; CIA</t></r></si></sst>",
        "s/2.xml": """<worksheet xmlns="m"><sheetData>
            <row><c r="A1" t="s"><v>0</v></c></row>
            <row><c r="B2"><v>45351.5</v></c><c r="C2"><v>1007</v></c><c t="s"><v>1</v></c><c r="W2"><v>-23.5</v></c>
                 <c r="AA2" t="inlineStr"><is><t>COLETA</t></is></c></row>
            <row><c r="A3"/></row>
            <row><c r="C4" t="str"><v>N/A</v></c></row></sheetData></worksheet>""",
    }
    workbook = io.BytesIO()
    with zipfile.ZipFile(workbook, "w") as archive:
        for name, text in members.items():
            archive.writestr(f"xl/{name}", text)
    folder = write_landing_files(
        tmp_path,
        {"simp/a.xlsx": workbook.getvalue(), "simp/b.csv": b"header\n,,1008\n"},
    )
    df = read_source(spark, folder, catalog.STATION_PRODUCTS, "files").orderBy("linha")
    assert df.select(
        "data_publicacao", "codigo_isimp", "razao_social", "latitude", "origem"
    ).collect() == [
        ("29/02/2024", "1007", "GÁS & CIA", "-23.5", "COLETA"),
        (None, None, None, None, None),
        (None, "1008", None, None, None),
    ]


def test_header_drift_raises_without_landing_folder(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no landing folder"):
        header_drift(spark, str(tmp_path))


def test_header_drift(spark, medium, tmp_path):
    files = read_archived_files(medium) | {
        "postos/blank.csv": b"\n",
        "postos/void.csv": b"",
        "simp/short.csv": b"a,b\n",
    }
    files |= {"distribuidores/cut.csv": b"only\ntwo lines\n", "other/a.csv": b"a\n"}
    files |= {
        "tancagem/_b.csv": b"Tag\n",
        "tancagem/.c.csv": b"",
        "tancagem/_late/d.csv": b"Uf\n",
    }
    expected = []
    for source in catalog.REGISTRIES:
        columns = source.layout.headers
        for path, records in parse_files(files, source.layout).items():
            header = records[0] if records else []
            drift = ("", "", False, len(header) == 27)
            if columns:
                missing = sorted(set(columns) - set(header))
                extra = sorted(set(header) - set(columns))
                reordered = [name for name in header if name in columns] != [
                    name for name in columns if name in header
                ]
                drift = ("|".join(missing), "|".join(extra), reordered, not missing)
            expected.append((path, source.layout.folder, len(header), *drift))
    assert_same_rows(
        header_drift(spark, write_landing_files(tmp_path, files)).collect(), expected
    )


def valid_cnpj_or_none(raw_cnpj: str | None) -> str | None:
    digits = re.sub("[^0-9]", "", raw_cnpj or "").zfill(14)
    return raw_cnpj if digits == cnpj(int(digits[:8]), int(digits[8:12])) else None
