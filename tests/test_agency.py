import hashlib
import hmac
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import agency as A
from ledgerloom.tables import read_table
from tests.oracle import assert_same

# Made up for the tests.
SECRET = b"a secret of the test"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert assert_same(A.agency_extract(spark, folder), folder, A.AGENCY_EXTRACT_SQL) > 0


@pytest.mark.parametrize("secret", [SECRET, SECRET * 9])
def test_pseudonyms_are_keyed_digests(spark, secret):
    got = spark.createDataFrame([(1,), (-20,), (None,)], "id bigint").select("id", A.pseudonym("id", secret)).collect()
    assert [r[1] for r in got] == [r.id and hmac.new(secret, str(r.id).encode(), hashlib.sha256).hexdigest() for r in got]


def test_written_tables_keep_all_rows_under_one_pseudonym_per_buyer(spark, sf0001):
    target = tempfile.mkdtemp() + "/agency"
    groups = A.agency_extract(spark, sf0001, target, SECRET)
    people = spark.read.parquet(f"{target}/buyers.parquet")
    assert people.columns == ["pseudonym", "city", "birth_decade", "segment"]
    assert people.count() == groups.where("released").agg(F.sum("n_buyers")).first()[0] == people.select("pseudonym").distinct().count()
    assert people.groupBy(*A.GROUP).count().where("count < 5").isEmpty()
    for name in ("receipt_lines", "site_events"):
        rows, written = read_table(spark, sf0001, name), spark.read.parquet(f"{target}/{name}.parquet")
        assert "buyer_id" not in written.columns
        assert written.exceptAll(rows.withColumn("buyer_id", A.pseudonym("buyer_id", SECRET))).isEmpty() and written.count() == rows.count()


def test_an_address_in_an_event_is_refused(spark, sf0001):
    folder, target = tempfile.mkdtemp(), tempfile.mkdtemp()
    buyers = read_table(spark, sf0001, "buyers").where("email IS NOT NULL")
    email = buyers.first().email.strip().upper()
    # A made-up search for somebody's address.
    events = spark.createDataFrame([("/search", '{"q": "%s"}' % email)], "page string, payload string")
    events.write.parquet(f"{target}/site_events.parquet")
    with pytest.raises(A.PersonalDataLeft):
        A.refuse_identifiers(spark, target, buyers)
    A.refuse_identifiers(spark, target, buyers.where(F.lower(F.trim("email")) != email.lower()))
