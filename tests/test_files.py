import os

from tessera.sources.files import read_csv, read_labelled_files


def test_read_csv_drops_index_and_applies_schema(spark, scratch):
    path = os.path.join(scratch, "salary.csv")
    with open(path, "w") as f:
        # Made-up rows for the test, written with a leading index column.
        f.write(",YearsExperience,Salary\n0,1.1,39343.0\n1,1.3,46205.0\n")
    df = read_csv(spark, path)
    assert df.columns == ["YearsExperience", "Salary"] and df.count() == 2
    typed = read_csv(spark, path, schema="idx int, YearsExperience double, Salary double", drop_index=False)
    assert dict(typed.dtypes)["Salary"] == "double"


def test_labelled_files(spark, scratch):
    for cls, n in (("roses", 2), ("daisy", 1)):
        os.makedirs(os.path.join(scratch, cls))
        for i in range(n):
            with open(os.path.join(scratch, cls, f"{i}.jpg"), "wb") as f:
                f.write(b"\xff\xd8made-up-bytes")
    got = {(r.label, r.label_id) for r in read_labelled_files(spark, scratch, "*.jpg").collect()}
    assert got == {("daisy", 0), ("roses", 1)}
