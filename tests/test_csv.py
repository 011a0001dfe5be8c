import os
import tempfile

from rowforge.sources.csv import read_csv


def write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="rowforge-csv-test-")
    path = os.path.join(folder, "data.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_all_text_and_inferred(spark):
    path = write("a,b,name\n1, 36 months,\"x \"\"y\"\"\"\n2,NA,z\n")
    text = read_csv(spark, path)
    assert [f.dataType.simpleString() for f in text.schema.fields] == ["string"] * 3
    assert text.collect()[0]["name"] == 'x "y"'
    inferred = read_csv(spark, path, infer_schema=True)
    assert inferred.schema["a"].dataType.simpleString() == "int"
    assert inferred.schema["b"].dataType.simpleString() == "string"


def test_keep_whitespace(spark):
    path = write("id,term\n1, 36 months \n")
    assert read_csv(spark, path, keep_whitespace=True).first()["term"] == " 36 months "
    assert read_csv(spark, path).first()["term"] in (" 36 months ", "36 months")


def test_drop_malformed_independent_of_projection(spark):
    path = write("id,score,label\n1,0.5,a\n2,oops,b\n3,0.7\n4,0.9,d\n")
    df = read_csv(spark, path, schema="id int, score double, label string", drop_malformed=True)
    assert df.count() == len(df.collect()) == len(df.select("id").collect())
    assert sorted(r.id for r in df.collect()) == [1, 4]


def test_profiles_with_quoted_line_breaks(spark, tmp_path):
    from rowforge.plans.profiles import CSV_COLUMNS, ingest_profiles_csv

    # Made-up profiles: a two-line text with quotes and blanks, an empty one, a shifted record.
    (tmp_path / "part.csv").write_text(
        ",".join(CSV_COLUMNS) + "\n"
        + '1,male, 0.5 ,"a, b",3,FF," Ann ",,"  first\nsecond ""line"" "\n'
        + '2,,,,,,,,""\n'
        + '3,link,http://x,,,,,,text\n'
    )
    got = ingest_profiles_csv(spark, str(tmp_path), str(tmp_path / "out")).orderBy("unit_id")
    assert [tuple(r) for r in got.collect()] == [
        (1, "male", 0.5, "a, b", 3, "FF", " Ann ", None, '  first\nsecond "line" '),
        (2, None, None, None, None, None, None, None, None),
    ]
    assert tuple(spark.read.parquet(str(tmp_path / "out/counts")).first()) == (3, 1)


def test_damaged_records_keep_their_text(spark):
    from rowforge.sources.csv import read_records

    # Made-up records: a line break and a comma in quotes, fields missing, and one to three too many.
    records = ['1,"x, ""y""\nz",c', "2,b", "3,b,c,d", '4,b,c,"d, d",e', "5,b,c,,", "6,b,c,d,e,f", '7," b ",']
    found = {r["a"]: r for r in read_records(spark, write("a,b,c\n" + "\n".join(records) + "\n"), ["a", "b", "c"]).collect()}
    assert [found[str(n)]["n_fields"] for n in range(1, 8)] == [3, 2, 4, 5, 5, 6, 3]
    # A record of exactly two surplus fields is written anew, with its values in quotes.
    assert [found[str(n)]["record"] for n in (1, 2, 3, 6, 7)] == [records[n - 1] for n in (1, 2, 3, 6, 7)]
    assert (found["4"]["record"], found["5"]["record"]) == ('"4","b","c","d, d","e"', '"5","b","c",,')
    assert found["1"]["b"] == 'x, "y"\nz' and found["7"]["b"] == " b " and found["2"]["c"] is None


def test_column_types_despite_junk(spark):
    from rowforge.operators.column_types import column_types, misfitting_values, with_types

    rows = [(str(n), f" {n}.5", "1", None, "t") for n in range(19)] + [("n/a", "", "99999999999999999999", " ", "7")]
    table = spark.createDataFrame(rows, "a string, b string, c string, d string, `e.f` string")
    found = {r["column_name"]: tuple(r)[1:] for r in column_types(table).collect()}
    assert found == {
        "a": (20, 19, 19, "string", "bigint", 1), "b": (19, 19, 0, "double", "double", 0), "c": (20, 20, 19, "double", "double", 0),
        "d": (0, 0, 0, "string", "string", 0), "e.f": (20, 1, 1, "string", "string", 0),
    }
    types = {name: row[4] for name, row in found.items()}
    assert with_types(table, types).where("a is null").first()[1:] == (None, 1e20, " ", "7")
    assert [tuple(r) for r in misfitting_values(table, types).collect()] == [("a", "n/a", 1)]
    assert {r["strict_type"] for r in column_types(table.limit(0)).collect()} == {"string"}
