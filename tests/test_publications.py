"""Grades under a lasting name: replaced as a whole, readable from other sessions, safe when stopped."""

import os

import pytest

from mercato.plans import jobs
from mercato.sources import publications
from support import diff_rows


def test_a_publication_replaces_the_former_as_a_whole(spark, tmp_path):
    folder = str(tmp_path / "grades")
    publications.publish(spark.range(5), folder)
    publications.publish(spark.range(10, 12).withColumnRenamed("id", "person"), folder)
    other = spark.newSession()
    assert sorted(tuple(r) for r in publications.read_published(other, folder).collect()) == [(10,), (11,)]


def test_a_stop_leaves_the_former_rows_readable(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "grades")
    publications.publish(spark.range(3), folder)
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(publications.time, "time_ns", lambda: (_ for _ in ()).throw(KeyboardInterrupt()))
        publications.publish(spark.range(100), folder)
    with pytest.raises(Exception, match="division"):
        publications.publish(spark.sql("SELECT raise_error('division') AS id"), folder)
    assert publications.read_published(spark, folder).count() == 3


def test_the_report_comes_from_the_published_grades(spark, data_dir, tmp_path):
    root, folder = os.path.join(data_dir, "sf0.001"), str(tmp_path / "grades")
    first = jobs.grades_publication_job(spark, root, folder).collect()
    again = jobs.grades_publication_job(spark, root, folder).collect()
    assert not diff_rows(first, again)
    published = publications.read_published(spark.newSession(), folder)
    assert not diff_rows(published.collect(), jobs.customer_grading_job(spark, root).collect())
