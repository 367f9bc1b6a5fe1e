"""Reading one day of a partitioned layout."""

from pyspark.sql import functions as F


def test_separated_text_keeps_quotes(spark, tmp_path):
    from autoscope.plans.ratings import import_rating_files

    # Made up for the test: titles that open with a quote or hold commas.
    (tmp_path / "m").write_text('7::"Quoted, (1999)::Drama||Comedy\n8::Plain\\ (2000)::\n', encoding="utf-8")
    (tmp_path / "u").write_text("1::F::25::3::\n")
    (tmp_path / "r").write_text("1::7::5.0::100\n2::8::3.0::200\n1::9::1.0::300\n")
    got = import_rating_files(spark, *(str(tmp_path / n) for n in "rum"), out=str(tmp_path / "out"))
    rows = {r.item_id: r for r in got.collect()}
    assert rows[7].title == '"Quoted, (1999)' and rows[7].genre_list == ["Drama", "Comedy"]
    assert rows[7].gender == "F" and rows[7].zip is None
    assert rows[8].title == "Plain\\ (2000)" and rows[8].genre_list == [] and rows[8].gender is None
    assert rows[9].title is None and rows[9].genre_list is None
