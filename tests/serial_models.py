"""Plain serial models of the ordered operators, for tests.

Each model reads the stored tables with pandas and applies the requests one at a
time in request_seq order, exactly as a row-at-a-time database would. They are
slow by design and only run on small data.
"""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd


def read(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def rt(v):
    if v is None or (isinstance(v, float) and v != v):
        return None
    return v.rstrip(" ") if isinstance(v, str) else v


def na(v) -> bool:
    return v is None or (isinstance(v, float) and v != v) or v is pd.NA


def rnd(d) -> int:
    return int(Decimal(d).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def int_text(s):
    import re
    if s is None:
        return None
    return int(s) if re.fullmatch(r"[+-]?[0-9]+", s) else None


def dedupe(df: pd.DataFrame) -> pd.DataFrame:
    return df.drop_duplicates(subset=["request_seq"]).sort_values("request_seq")


def admit_enrollments(data_dir: str, counted_twice: bool = True) -> dict[int, str | None]:
    """request_seq -> rule (None when accepted)."""
    courses = {rt(r.course_id): Decimal(r.credits) for r in read(data_dir, "courses").itertuples()}
    students = {rt(r.student_id): (None if na(r.tot_credits) else int(r.tot_credits))
                for r in read(data_dir, "student").itertuples()}
    offers = {}
    for r in read(data_dir, "course_offers").itertuples():
        offers[(rt(r.course_id), rt(r.session), int(r.semester))] = [
            None if na(r.capacity) else int(r.capacity), None if na(r.enrollments) else int(r.enrollments)]
    rows = defaultdict(list)
    for r in read(data_dir, "student_courses").itertuples():
        rows[rt(r.student_id)].append((rt(r.course_id), rt(r.session), int(r.semester)))
    balance = dict(students)
    req = dedupe(read(data_dir, "enrollment_requests"))
    out = {}
    for r in req[req.op == "insert"].itertuples():
        sid, cid, ses = rt(r.student_id), rt(r.course_id), rt(r.session)
        sem = None if na(r.semester) else int(r.semester)
        grade = None if na(r.grade) else Decimal(r.grade)
        credits = courses.get(cid)
        c = None if credits is None else rnd(credits)
        off = offers.get((cid, ses, sem))
        mine = rows.get(sid, [])
        term = [x for x in mine if x[1] == ses and x[2] == sem] if None not in (sid, ses, sem) else []
        bal = balance.get(sid)
        ey, sy = (sid or "")[:4] if sid else None, ses[:4] if ses else None
        bad_year = (ey is not None and int_text(ey) is None) or (sy is not None and int_text(sy) is None)
        if off and off[0] is not None and off[1] is not None and off[1] >= off[0]:
            rule = "capacity"
        elif len({x[0] for x in term}) >= 5:
            rule = "term_course_limit"
        elif bal is not None and c is not None and bal + c > 60:
            rule = "total_credit_limit"
        elif (c == 5 and ey and sy and int_text(ey) is not None and int_text(sy) is not None
              and int_text(ey) != int_text(sy)) or bad_year:
            rule = "first_year_course"
        elif (None in (sid, cid, ses, sem, grade) or sem not in (1, 2) or not (0 <= grade <= 10)
              or sid not in students or credits is None or cid in {x[0] for x in mine}):
            rule = "constraint"
        elif rnd(sum((courses[x[0]] for x in term if x[0] in courses), Decimal(0)) + credits) + c * counted_twice > 26:
            rule = "term_credit_limit"
        else:
            rule = None
            rows[sid].append((cid, ses, sem))
            if off and off[1] is not None:
                off[1] += 1
            balance[sid] = rnd(sum((courses[x[0]] for x in rows[sid] if x[0] in courses), Decimal(0)))
        out[int(r.request_seq)] = rule
    return out


def _enrollment_rows(data_dir: str) -> list[tuple]:
    return [(rt(r.student_id), rt(r.course_id), rt(r.session), int(r.semester), Decimal(r.grade))
            for r in read(data_dir, "student_courses").itertuples()]


def _c(courses: dict, cid) -> int:
    return rnd(courses[cid]) if cid in courses else 0


def update_enrollments(data_dir: str) -> dict[int, str | None]:
    courses = {rt(r.course_id): Decimal(r.credits) for r in read(data_dir, "courses").itertuples()}
    students = {rt(r.student_id): (None if na(r.tot_credits) else int(r.tot_credits))
                for r in read(data_dir, "student").itertuples()}
    rows = _enrollment_rows(data_dir)
    balance = dict(students)
    req = dedupe(read(data_dir, "enrollment_requests"))
    out = {}
    for r in req[req.op == "update"].itertuples():
        old = r.old if isinstance(r.old, dict) else {"student_id": None, "course_id": None}
        ko = (rt(old["student_id"]), rt(old["course_id"]))
        sid, cid, ses = rt(r.student_id), rt(r.course_id), rt(r.session)
        sem = None if na(r.semester) else int(r.semester)
        grade = None if na(r.grade) else Decimal(r.grade)
        kn = (sid, cid)
        targets = [x for x in rows if (x[0], x[1]) == ko]
        if not targets:
            out[int(r.request_seq)] = "missing"
            continue
        others = sum(1 for x in rows if (x[0], x[1]) == kn) - (1 if kn == ko else 0)
        delta = _c(courses, cid) - _c(courses, ko[1])
        bal = balance.get(sid)
        bad = (None in (sid, cid, ses, sem, grade) or sem not in (1, 2) or not (0 <= grade <= 10)
               or sid not in students or cid not in courses or len(targets) > 1 or others > 0
               or (bal is not None and bal + delta < 0))
        if bad:
            out[int(r.request_seq)] = "constraint"
            continue
        rows.remove(targets[0])
        rows.append((sid, cid, ses, sem, grade))
        balance[sid] = bal + delta
        out[int(r.request_seq)] = None
    return out


def drop_enrollments(data_dir: str) -> dict[int, str | None]:
    courses = {rt(r.course_id): Decimal(r.credits) for r in read(data_dir, "courses").itertuples()}
    balance = {rt(r.student_id): (None if na(r.tot_credits) else int(r.tot_credits))
               for r in read(data_dir, "student").itertuples()}
    rows = _enrollment_rows(data_dir)
    req = dedupe(read(data_dir, "enrollment_requests"))
    out = {}
    for r in req[req.op == "delete"].itertuples():
        old = r.old if isinstance(r.old, dict) else {"student_id": None, "course_id": None}
        k = (rt(old["student_id"]), rt(old["course_id"]))
        targets = [x for x in rows if (x[0], x[1]) == k]
        if not targets:
            out[int(r.request_seq)] = "missing"
            continue
        refund = sum(_c(courses, x[1]) for x in targets)
        bal = balance.get(k[0])
        if bal is not None and bal - refund < 0:
            out[int(r.request_seq)] = "constraint"
            continue
        rows = [x for x in rows if (x[0], x[1]) != k]
        if bal is not None:
            balance[k[0]] = bal - refund
        out[int(r.request_seq)] = None
    return out


SUFFIX = ".example.edu"
STUDENT_FIELDS = ["student_id", "first_name", "last_name", "address", "contact_number", "email_id",
                  "tot_credits", "dept_id"]


def _student_req(r) -> dict:
    d = {f: rt(getattr(r, f)) for f in STUDENT_FIELDS}
    d["tot_credits"] = None if na(d["tot_credits"]) else int(d["tot_credits"])
    d["old_student_id"] = rt(r.old_student_id)
    return d


def _email_ok(email, sid) -> bool:
    if email is None:
        return True
    if "@" not in email:
        return False
    dom = email.split("@", 1)[1]
    return dom == (sid[4:7] if len(sid) >= 5 else None) + SUFFIX if len(sid) >= 5 else False


def admit_students(data_dir: str) -> dict[int, str | None]:
    st = read(data_dir, "student")
    ids = {rt(x) for x in st.student_id}
    contacts = {rt(x) for x in st.contact_number if not na(x)}
    emails = {rt(x) for x in st.email_id if not na(x)}
    depts = {rt(x) for x in read(data_dir, "department").dept_id}
    ve = {(rt(r.dept_id), int(r.entry_year)): int(r.seq_number) for r in read(data_dir, "valid_entry").itertuples()}
    req = dedupe(read(data_dir, "student_requests"))
    out = {}
    for r in req[req.op == "insert"].itertuples():
        q = _student_req(r)
        sid = q["student_id"]
        year = int_text(sid[:4]) if sid else None
        serial = int_text(sid[-3:]) if sid else None
        id_dept = sid[4:7] if sid and len(sid) >= 5 else None
        email = None if na(r.email_id) else r.email_id
        if year is None or serial is None:
            rule = "parse"
        elif (q["dept_id"], year) not in ve:
            rule = "cohort"
        elif (id_dept, year) in ve and ve[(id_dept, year)] != serial:
            rule = "serial"
        elif email is not None and not ("@" in email and id_dept is not None
                                        and email.split("@", 1)[1] == id_dept + SUFFIX and email[:10] == sid):
            rule = "email"
        elif (None in (q["student_id"], q["first_name"], q["contact_number"], q["tot_credits"])
              or q["tot_credits"] < 0 or q["dept_id"] not in depts or sid in ids
              or q["contact_number"] in contacts or (email is not None and email in emails)):
            rule = "constraint"
        else:
            rule = None
            ids.add(sid)
            contacts.add(q["contact_number"])
            if email is not None:
                emails.add(email)
            ve[(q["dept_id"], year)] += 1
        out[int(r.request_seq)] = rule
    return out


def _grades(data_dir: str) -> dict:
    g = defaultdict(lambda: [Decimal(0), 0])
    for r in read(data_dir, "student_courses").itertuples():
        g[rt(r.student_id)][0] += Decimal(r.grade)
        g[rt(r.student_id)][1] += 1
    return g


def transfer_students(data_dir: str) -> dict[int, str | None]:
    st = read(data_dir, "student")
    stored_dept = {rt(r.student_id): rt(r.dept_id) for r in st.itertuples()}
    ids = set(stored_dept)
    log = read(data_dir, "student_dept_change")
    logged = {rt(x) for x in log.old_student_id} | {rt(x) for x in log.new_student_id}
    depts = {rt(x) for x in read(data_dir, "department").dept_id}
    grades = _grades(data_dir)
    req = dedupe(read(data_dir, "student_requests"))
    out = {}
    for r in req[req.op == "update"].itertuples():
        q = _student_req(r)
        old, new, dept = q["old_student_id"], q["student_id"], q["dept_id"]
        if old not in stored_dept:
            continue
        od = stored_dept[old]
        if not (dept != od or dept is None or od is None):
            continue
        year = int_text(old[:4])
        gs, gc = grades.get(old, [Decimal(0), 0])
        if dept is not None and od is not None and old in logged:
            msg = "Department can be changed only once"
        elif year is not None and year < 2022:
            msg = "Entry year must be >= 2022"
        elif gc == 0 or gs <= Decimal("8.5") * gc:
            msg = "Low Grade"
        elif dept is None or od is None or dept not in depts or new is None or (new != old and new in ids):
            msg = "constraint"
        else:
            msg = None
            ids.discard(old)
            ids.add(new)
            logged.update({old, new})
        out[int(r.request_seq)] = msg
    return out


def update_students(data_dir: str) -> dict[int, str | None]:
    st = read(data_dir, "student")
    rows = {rt(r.student_id): {f: rt(getattr(r, f)) for f in STUDENT_FIELDS} for r in st.itertuples()}
    snapshot_dept = {k: v["dept_id"] for k, v in rows.items()}
    current = {k: dict(v) for k, v in rows.items()}
    holder = {k: k for k in rows}
    named = ({rt(x) for x in read(data_dir, "student_courses").student_id}
             | {rt(x) for x in read(data_dir, "student_dept_change").old_student_id}
             | {rt(x) for x in read(data_dir, "student_dept_change").new_student_id})
    req = dedupe(read(data_dir, "student_requests"))
    out = {}
    for r in req[req.op == "update"].itertuples():
        q = _student_req(r)
        old = q["old_student_id"]
        stored = old in snapshot_dept
        if stored and not (q["dept_id"] is not None and snapshot_dept[old] is not None
                           and q["dept_id"] == snapshot_dept[old]):
            continue
        root = holder.get(old)
        if root is None or current[root]["dept_id"] != q["dept_id"]:
            out[int(r.request_seq)] = "missing"
            continue
        me = current[root]

        def held(field):
            v = q[field]
            if v is None:
                return False
            return any(other[field] == v for k, other in current.items() if k != root)

        bad = (None in (q["student_id"], q["first_name"], q["contact_number"], q["tot_credits"])
               or q["tot_credits"] < 0 or held("contact_number") or held("email_id") or held("student_id")
               or (q["student_id"] != me["student_id"] and me["student_id"] in named))
        if bad:
            out[int(r.request_seq)] = "constraint"
            continue
        del holder[me["student_id"]]
        holder[q["student_id"]] = root
        current[root] = {f: q[f] for f in STUDENT_FIELDS}
        out[int(r.request_seq)] = None
    return out


def admit_offerings(data_dir: str) -> dict[int, str | None]:
    courses = {rt(x) for x in read(data_dir, "courses").course_id}
    resign = {rt(r.professor_id): int(r.resign_year) for r in read(data_dir, "professor").itertuples()}
    offers = read(data_dir, "course_offers")
    keys = {(rt(r.course_id), rt(r.session), int(r.semester)) for r in offers.itertuples()}
    load = defaultdict(int)
    for r in offers.itertuples():
        load[(rt(r.professor_id), rt(r.session))] += 1
    req = dedupe(read(data_dir, "offering_requests"))
    out = {}
    for r in req[req.op == "insert"].itertuples():
        cid, ses, pid = rt(r.course_id), rt(r.session), rt(r.professor_id)
        sem = None if na(r.semester) else int(r.semester)
        yt = ses[:4] if ses else None
        if cid is None or cid not in courses:
            rule = "course"
        elif pid is None or pid not in resign:
            rule = "professor"
        elif load[(pid, ses)] >= 4:
            rule = "load"
        elif yt is not None and (int_text(yt) is None or int_text(yt) >= resign[pid]):
            rule = "resigned"
        elif ses is None or sem is None or sem not in (1, 2) or (cid, ses, sem) in keys:
            rule = "constraint"
        else:
            rule = None
            keys.add((cid, ses, sem))
            load[(pid, ses)] += 1
        out[int(r.request_seq)] = rule
    return out


def cancel_offerings(data_dir: str) -> dict[int, str | None]:
    courses = {rt(r.course_id): Decimal(r.credits) for r in read(data_dir, "courses").itertuples()}
    balance = {rt(r.student_id): (None if na(r.tot_credits) else int(r.tot_credits))
               for r in read(data_dir, "student").itertuples()}
    keys = {(rt(r.course_id), rt(r.session), int(r.semester)) for r in read(data_dir, "course_offers").itertuples()}
    rows = _enrollment_rows(data_dir)
    req = dedupe(read(data_dir, "offering_requests"))
    out = {}
    for r in req[req.op == "delete"].itertuples():
        k = (rt(r.course_id), rt(r.session), None if na(r.semester) else int(r.semester))
        if k not in keys:
            out[int(r.request_seq)] = "missing"
            continue
        hit = [x for x in rows if (x[1], x[2], x[3]) == k]
        refund = defaultdict(int)
        for x in hit:
            refund[x[0]] += _c(courses, x[1])
        if any(balance.get(s) is not None and balance[s] - v < 0 for s, v in refund.items()):
            out[int(r.request_seq)] = "constraint"
            continue
        keys.discard(k)
        rows = [x for x in rows if (x[1], x[2], x[3]) != k]
        for s, v in refund.items():
            if balance.get(s) is not None:
                balance[s] -= v
        out[int(r.request_seq)] = None
    return out
