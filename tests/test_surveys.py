import csv
import io
import zipfile
from collections import defaultdict

import duckdb
import pytest

from civicpanel.plans import jobs, surveys
from civicpanel.sources.grids import read_grids, workbook_grids
from civicpanel.storage import table_path

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(sheets: list[list[list]]) -> bytes:
    """A made-up .xlsx file; text cells are shared strings, numbers number cells, None leaves a cell out."""
    texts: list[str] = []
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for n, rows in enumerate(sheets, 1):
            xml = ""
            for r, row in enumerate(rows, 1):
                xml += f'<row r="{r}">'
                for c, value in enumerate(row):
                    if isinstance(value, str):
                        texts.append(value)
                        xml += f'<c r="{chr(65 + c)}{r}" t="s"><v>{len(texts) - 1}</v></c>'
                    elif value is not None:
                        xml += f'<c r="{chr(65 + c)}{r}"><v>{value}</v></c>'
                xml += "</row>"
            z.writestr(f"xl/worksheets/sheet{n}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{xml}</sheetData></worksheet>')
        tags = "".join(f'<sheet name="s{n}" sheetId="{n}" r:id="r{n}"/>' for n in range(1, len(sheets) + 1))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{tags}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="r{n}" Target="worksheets/sheet{n}.xml"/>' for n in range(1, len(sheets) + 1))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">' + "".join(f"<si><t>{t}</t></si>" for t in texts) + "</sst>")
    return out.getvalue()


def test_split_sheets_big5_texts_and_broken_files(spark):
    first = [[["題"], ["項目", " 甲縣", "台中市"], ["受訪婦女數", 10, "-"], ["現有子女數", 5, 7], ["資料來源：x"]],
             [["題"], ["項目", "乙　縣"], ["受訪婦女數", 3]]]
    further = [[["題"], ["項目", "甲縣", "臺中市"], ["理想子女數合計", 20, None]], [["題"], ["項目", "乙縣"], ["就業婦女數", 1]], []]
    text = '項目,甲縣,臺中縣\r\n受訪婦女數,"1,000",---\r\n\r\n現有子女數,---,4\r\n有子女婦女數,nan\r\n'.encode("big5")
    book = workbook(first + further)
    files = [("102年a.xlsx", book), ("102年b.csv", text), ("103年broken.xlsx", book[:len(book) // 2]), ("103年none.csv", None),
             ("103年wrong.csv", b"\xff\xff"), ("103年c.txt", b"x"), ("103年empty.csv", b"")]
    grids = read_grids(spark.createDataFrame([(*f, "x") for f in files], "file string, content binary, sheet string"), "big5")
    bad = {r.file: r.problem for r in grids.filter("problem is not null").collect()}
    assert set(bad) == {"103年broken.xlsx", "103年none.csv", "103年wrong.csv", "103年c.txt"}
    postal = spark.createDataFrame([("臺中市", "x", 1), ("甲縣", "x", 2)], "countyname string, townname string, zipcode int")
    got = {tuple(r) for r in surveys.survey_table(grids, postal).collect()}
    assert got == {(102, "甲縣", 2, 1010, None, 5, 20, None, 0.5), (102, "臺中市", 2, None, None, 11, None, None, None),
                   (102, "乙縣", 1, 3, None, None, None, 1, None)}


@pytest.mark.parametrize("folder", ["odd_dir", "sf_mid"])
def test_survey_job_matches_a_plain_reading(spark, request, folder):
    folder = request.getfixturevalue(folder)
    con = duckdb.connect()
    counties = {c for c, in con.sql(f"SELECT DISTINCT countyname FROM '{folder}/postal_code.parquet'").fetchall()}
    sums, files, unreadable = defaultdict(lambda: [None] * 5), defaultdict(set), set()
    ratio = defaultdict(lambda: [0, 0])
    for file, content in con.sql(f"SELECT file, content FROM '{folder}/report_files.parquet'").fetchall():
        try:
            grids = (workbook_grids(file, content) if file.endswith("xlsx") else
                     [[[c.strip() for c in next(iter(csv.reader([line])))] for line in
                       content.decode("big5").split("\r\n") if line]])
        except zipfile.BadZipFile:
            unreadable.add(file)
            continue
        found = defaultdict(dict)
        for grid in grids:
            names = None
            for row in grid:
                if names is None:
                    names = row if row and row[0] == "項目" else None
                elif row[0] in surveys.INDICATORS:
                    for county, value in zip(names[1:], row[1:] + [None] * 30):
                        county = "".join(county.split()).replace("台", "臺")
                        if county not in counties and county[:-1] + "市" in counties:
                            county = county[:-1] + "市"
                        value = (value or "").replace(",", "")
                        found[county][row[0]] = int(float(value)) if value.replace(".", "").isdigit() else None
        for county, values in found.items():
            key = int(file[:3]), county
            files[key].add(file)
            for i, label in enumerate(surveys.INDICATORS):
                if values.get(label) is not None:
                    sums[key][i] = (sums[key][i] or 0) + values[label]
            if values.get("受訪婦女數") is not None and values.get("現有子女數") is not None:
                ratio[key][0] += values["現有子女數"]
                ratio[key][1] += values["受訪婦女數"]
    got = {(r.year, r.county): r for r in jobs.survey_files_ingest(spark, folder).collect()}
    assert set(got) == set(files)
    for key, r in got.items():
        assert [r.files, r.women, r.mothers, r.children, r.wanted_children, r.employed] == [len(files[key]), *sums[key]], key
        a, b = ratio[key]
        assert r.children_per_woman == (pytest.approx(a / b) if b else None)
    assert {r.file for r in spark.read.parquet(table_path(spark, "survey_files_quarantine")).collect()} == unreadable
