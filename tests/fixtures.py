"""Builders of small input tables and archives for the tests. All rows are made up."""

import datetime
import io
import os
import zipfile

import pandas as pd

LANDED = datetime.datetime(2026, 1, 10)


def zip_bytes(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def xlsx_bytes(rows):
    """A one-sheet workbook; ``rows`` maps a row number to ``{column_letter: value}``.
    Strings go to the shared-string table, numbers stay numeric cells."""
    strings, cells_xml = [], []
    for r in sorted(rows):
        cells = []
        for col, value in sorted(rows[r].items()):
            ref = f"{col}{r}"
            if isinstance(value, str):
                strings.append(value)
                cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{value}</v></c>')
        cells_xml.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    pkg = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
    sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
    return zip_bytes(
        {
            "xl/workbook.xml": f'<workbook {ns} {rel_ns}><sheets><sheet name="P" sheetId="1" r:id="rId1"/></sheets></workbook>',
            "xl/_rels/workbook.xml.rels": f'<Relationships {pkg}><Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="w"/></Relationships>',
            "xl/worksheets/sheet1.xml": f"<worksheet {ns}><sheetData>{''.join(cells_xml)}</sheetData></worksheet>",
            "xl/sharedStrings.xml": f"<sst {ns}>{sst}</sst>",
        }
    )


REGISTRY_COLUMNS = ["row_no", "entity_id", "tax_id", "legal_name", "trade_name", "category", "city", "state",
                    "registered_on", "sales_region"]


def registry_frame(rows):
    return pd.DataFrame(
        [(i + 1, k, t, n, None, c, None, s, None, None) for i, (k, t, n, c, s) in enumerate(rows)],
        columns=REGISTRY_COLUMNS,
    )


def ledger_frame(archives):
    """ledger_lines rows from ``{archive: [(reg_ans, account_code, description, amount_text), ...]}``."""
    rows = []
    for archive, lines in archives.items():
        for i, (key, code, desc, amount) in enumerate(lines, start=2):
            rows.append((archive, "m.csv", i, None, key, code, desc, None, amount, LANDED))
    return pd.DataFrame(rows, columns=["archive", "member", "row_no", "ref_date", "reg_ans", "account_code",
                                       "description", "opening_text", "amount_text", "landed_at"])


def write_tables(folder, **frames):
    os.makedirs(folder, exist_ok=True)
    for name, frame in frames.items():
        frame.to_parquet(os.path.join(folder, f"{name}.parquet"), index=False, coerce_timestamps="us")
    return folder
