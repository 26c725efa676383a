"""Release notes and scripts read from text files.

The file contents below are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile
from workforce_analytics.plans import releases


def _write(root, rel, text, newline=""):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline=newline) as f:
        f.write(text)


def _notes(root):
    notes = tempfile.mkdtemp(prefix="notes-")
    _write(notes, "release.txt", "db/Tables/t.sql\ndb/Views/v.sql\ndb/Views/gone.sql\nmisc/x.sql\n")
    return notes


def test_bundles_join_scripts_in_deploy_order(spark):
    root, notes, out = (tempfile.mkdtemp(prefix=p) for p in ("repo-", "notes-", "out-"))
    _write(root, "Views/v.sql", " create view v as select 1 ;;\r\n")
    _write(root, "Tables/t.sql", "create table t (k int)\r")
    _write(root, "Tables/blank.sql", "")
    _write(notes, "r1", "Views/v.sql\n Tables/t.sql\r\nTables/blank.sql\nViews/gone.sql\nTables/gone.sql\nTables/t.sql\nmisc/x.sql")
    _write(notes, "r2", "")
    got = {r.release_id: tuple(r)[1:] for r in releases.bundle_release_files(spark, notes, root, f"{out}/run").collect()}
    sql = "create table t (k int);\ncreate table t (k int);\ncreate view v as select 1 ;\n"
    assert got == {"r1": (4, ["Tables/gone.sql", "Views/gone.sql"], sql), "r2": (0, [], "")}
    with open(f"{out}/run/files/r1.sql", encoding="utf-8") as f:
        assert f.read() == sql
