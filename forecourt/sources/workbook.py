"""Read the first sheet of .xlsx workbooks as string records.

Spark has no built-in Excel reader, so each workbook is unzipped in a Python task and streamed row by row.
The format limits a sheet to about a million rows, which bounds a task's work per file.
"""

import io
import zipfile
from collections.abc import Collection, Iterator
from contextlib import suppress
from datetime import date, timedelta
from itertools import batched
from string import ascii_uppercase
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame

ROWS_PER_BATCH = 5_000
# Epochs for Excel serial dates in the default (1900) and 1904 date systems.
DAY_ZERO = date(1899, 12, 30)
DAY_ZERO_1904 = date(1904, 1, 1)


def read_sheet_records(
    workbooks_df: DataFrame, date_indices: Collection[int] = ()
) -> DataFrame:
    """Parse workbooks (`caminho`, `conteudo`) into `caminho`, `position` and `fields` for each non-empty row.

    Cell values are returned as stored: text verbatim and numbers as unformatted strings. In the columns at
    `date_indices`, cells stored as ISO dates or serial numbers are formatted as dd/MM/yyyy.
    """

    # The helpers are nested so they are pickled by value and executors do not need this package installed.
    def extract_text(item: ElementTree.Element) -> str:
        return "".join(
            part.text or ""
            for path in ("{*}t", "{*}r/{*}t")
            for part in item.iterfind(path)
        )

    def iter_elements(
        workbook: zipfile.ZipFile, member: str, tag: str
    ) -> Iterator[ElementTree.Element]:
        if member in workbook.namelist():
            for _, element in ElementTree.iterparse(workbook.open(member)):
                if element.tag.rpartition("}")[2] == tag:
                    yield element
                    element.clear()

    def get_first_sheet_path(workbook: zipfile.ZipFile) -> str:
        sheet = next(iter_elements(workbook, "xl/workbook.xml", "sheet"))
        rel_id = next(value for name, value in sheet.items() if name.endswith("}id"))
        relationships = iter_elements(
            workbook, "xl/_rels/workbook.xml.rels", "Relationship"
        )
        target = next(
            rel.get("Target") for rel in relationships if rel.get("Id") == rel_id
        )
        return target[1:] if target.startswith("/") else f"xl/{target}"

    def format_date(value: str, cell_type: str, epoch: date) -> str:
        with suppress(ValueError, OverflowError):
            parsed_date = (
                date.fromisoformat(value[:10])
                if cell_type == "d"
                else epoch + timedelta(float(value))
            )
            return f"{parsed_date:%d/%m/%Y}"
        return value

    def parse_row(
        row: ElementTree.Element, shared_strings: list[str], epoch: date
    ) -> list[str | None]:
        fields: list[str | None] = []
        for cell in row.iterfind("{*}c"):
            letters = cell.get("r", "").rstrip("0123456789")
            column = sum(
                (ascii_uppercase.index(letter) + 1) * 26**i
                for i, letter in enumerate(reversed(letters))
            )
            fields += [None] * (column - 1 - len(fields))
            value = cell.findtext("{*}v")
            inline_string = cell.find("{*}is")
            if inline_string is not None:
                value = extract_text(inline_string)
            elif value and cell.get("t") == "s":
                value = shared_strings[int(value)]
            elif (
                value
                and len(fields) in date_indices
                and cell.get("t", "n") in ("n", "d")
            ):
                value = format_date(value, cell.get("t"), epoch)
            fields.append(value)
        return fields

    def parse_workbooks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch.caminho, batch.conteudo):
                with zipfile.ZipFile(io.BytesIO(content)) as workbook:
                    shared_strings = [
                        extract_text(item)
                        for item in iter_elements(
                            workbook, "xl/sharedStrings.xml", "si"
                        )
                    ]
                    date1904_flags = {
                        props.get("date1904")
                        for props in iter_elements(
                            workbook, "xl/workbook.xml", "workbookPr"
                        )
                    }
                    epoch = (
                        DAY_ZERO_1904 if date1904_flags & {"1", "true"} else DAY_ZERO
                    )
                    row_elements = iter_elements(
                        workbook, get_first_sheet_path(workbook), "row"
                    )
                    rows = filter(
                        any,
                        (parse_row(row, shared_strings, epoch) for row in row_elements),
                    )
                    for chunk in batched(enumerate(rows), ROWS_PER_BATCH):
                        yield pd.DataFrame(
                            chunk, columns=["position", "fields"]
                        ).assign(caminho=path)

    return workbooks_df.mapInPandas(
        parse_workbooks, "caminho string, position int, fields array<string>"
    )
