"""Training-set encoding of an invented impression row, checked feature by feature."""

from adloom.plans.training import rows_per_impression, rows_per_tracker


def _impression(**fields):
    values = [""] * 36
    for pos, value in fields.items():
        values[int(pos[1:])] = value
    return ",".join(values)


# Invented impression: account 42, brand Acme, category shoes, page type clp, site 103,
# seller s1, pog p1, device d1, email u@example.com, product ad, tracker T1,
# 2016-09-27 13:30 UTC (a Tuesday), relevancy 7.9, price 1299.5, rating 4.3, seller flag true,
# os android, browser chrome. Its only click carries tracker t1.
WORKED = _impression(p0="42", p1="Acme", p5="shoes", p6="clp", p7="103", p8="s1", p11="p1", p12="d1",
                     p13="u@example.com", p15="product", p18="T1", p20="1474983000000", p21="7.9",
                     p24="1299.5", p25="4.3", p27="true", p31="android", p32="chrome")
CLICK = ",".join([""] * 18 + ["t1", "", "1474983100000", "0.5"])

PER_ROW = ("1\t1:42 2:794106780 3:1491595283 4:0 5:1 6:0 7:0 8:0 9:1 10:755411475 11:1462171798 "
           "12:1529297341 13:1603470338 14:13 15:3 16:7 18:1299 19:4 21:1 22:0 24:798278102 ")
PER_TRACKER = ("0\t1:42 2:1539756848 3:1491595283 4:0 5:1 6:0 7:0 8:0 9:1 10:755411475 11:1462171798 "
               "12:1529297341 13:1603470338 14:13 15:3 16:7 18:1299 19:4 21:1 22:0 23:2101285250 "
               "24:798278102 ")


def _tables(spark, impression_lines, click_lines):
    imps = spark.createDataFrame([("impressions/dt=2016-09-27/a.log", i * 1000, line)
                                  for i, line in enumerate(impression_lines)], "file string, offset bigint, line string")
    clicks = spark.createDataFrame([("clicks/dt=2016-09-27/c.log", i * 100, line)
                                    for i, line in enumerate(click_lines)], "file string, offset bigint, line string")
    return imps, clicks


def test_worked_row_per_row(spark):
    imps, clicks = _tables(spark, [WORKED], [CLICK])
    assert [r.text for r in rows_per_impression(imps, clicks).collect()] == [PER_ROW]


def test_worked_row_per_tracker(spark):
    imps, clicks = _tables(spark, [WORKED], [CLICK])
    assert [r.text for r in rows_per_tracker(imps, clicks).collect()] == [PER_TRACKER]


def test_filters_and_optional_fields(spark):
    header = "accountId,brand," + ",".join(f"f{i}" for i in range(34))
    not_product = WORKED.replace(",product,", ",search_ad,")
    zero_price = WORKED.replace(",1299.5,", ",0,")
    nan_price = WORKED.replace(",1299.5,", ",NaN,")
    bad_account = "4x2" + WORKED[2:]
    short = ",".join(WORKED.split(",")[:32])
    no_time = WORKED.replace(",1474983000000,", ",,")
    imps, clicks = _tables(spark, [header, not_product, zero_price, nan_price, bad_account, short, no_time], [CLICK])
    rows = rows_per_impression(imps, clicks).collect()
    assert len(rows) == 1
    indices = [f.idx for f in rows[0].features]
    assert 14 not in indices and 15 not in indices
    assert indices == sorted(indices)


def test_features_are_named_by_the_specification(spark):
    from adloom.functions.features import name_features
    from adloom.plans.training import feature_spec

    imps, clicks = _tables(spark, [WORKED], [CLICK])
    rows = rows_per_impression(imps, clicks)
    named = {(r.idx, r.name): r.value for r in name_features(rows, "features", feature_spec(False), ["file"]).collect()}
    assert named[(1, "accountId")] == 42.0
    assert named[(2, "brand")] == 794106780.0
    assert named[(14, "hour")] == 13.0
    assert named[(5, "pagetype[1]")] == 1.0
    assert all(idx != 23 for idx, _ in named)
