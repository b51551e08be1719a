"""Exam slots: clashing courses never share one, and no exam could be earlier."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import pytest

from registrar.operators.timetable import exam_timetable
from registrar.sources import load_tables
from tests.builders import tables
from tests.conftest import sf_dir


def assert_timetable(rows, enrollments):
    held, sitting = defaultdict(set), defaultdict(set)
    for student, course, session, semester in enrollments:
        held[student, session, semester].add(course)
        sitting[session, semester, course].add(student)
    clashing = defaultdict(set)
    for (_, session, semester), courses in held.items():
        for a, b in combinations(courses, 2):
            clashing[session, semester, a].add((session, semester, b))
            clashing[session, semester, b].add((session, semester, a))
    slot = {(r.session, r.semester, r.course_id): r.slot for r in rows}
    assert len(slot) == len(rows) and slot.keys() == sitting.keys()
    for r in rows:
        exam = r.session, r.semester, r.course_id
        others = {slot[x] for x in clashing[exam]}
        assert (r.students, r.clashes) == (len(sitting[exam]), len(clashing[exam]))
        assert r.slot not in others and set(range(1, r.slot)) <= others


@pytest.mark.parametrize("sf", ["sf0.001", "odd", "sf0.1"])
def test_stored_enrollments(spark, sf):
    t = load_tables(spark, sf_dir(sf))
    assert_timetable(exam_timetable(spark, t).collect(),
                     [(r.student_id, r.course_id, r.session, r.semester) for r in t.student_courses.collect()])


def test_terms_have_slots_of_their_own(spark):
    one = [("s", c, "2023-2024", 1, "5") for c in ("A", "B", "C", "B")] + [("t", "D", "2023-2024", 1, "5")]
    two = [("s", "A", "2023-2024", 2, "5"), ("t", "A", "2023-2024", 2, "5")]
    rows = exam_timetable(spark, tables(spark, student_courses=one + two)).collect()
    assert_timetable(rows, [r[:4] for r in one + two])
    assert sorted(r.slot for r in rows) == [1, 1, 1, 2, 3]
    assert exam_timetable(spark, tables(spark)).count() == 0
