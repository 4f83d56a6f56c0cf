"""The command line runs a sync end to end and leaves a table equal to its view."""

import os
import subprocess
import sys
import tempfile
from types import SimpleNamespace

import pytest

from changeflow.__main__ import main
from changeflow.plans import areas
from changeflow.session import ensure_checkpoint_dir
from changeflow.streaming.syncs import active_areas_rows, active_areas_sync
from tests.oracle import assert_same, duck


def test_active_areas_from_the_command_line(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    work = tempfile.mkdtemp(prefix="cli-")
    state, ckpt = os.path.join(work, "state"), os.path.join(work, "ckpt")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run([sys.executable, "-m", "changeflow", "active-areas", "--sources", source,
                           "--state", state, "--checkpoint", ckpt],
                          env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert_same(active_areas_rows(active_areas_sync(spark, state)), duck(source),
                areas.SYNC_ACTIVE_AREAS_SQL)


@pytest.mark.parametrize("job, missing", [("areas", "--state"), ("json-feed", "--output")])
def test_missing_folders_are_named(job, missing, capsys):
    with pytest.raises(SystemExit):
        main([job, "--sources", "x", "--checkpoint", "y"])
    assert missing in capsys.readouterr().err


def test_a_cluster_needs_a_shared_folder():
    settings = SimpleNamespace(get=lambda key, default=None: default)
    session = SimpleNamespace(conf=settings, sparkContext=SimpleNamespace(master="spark://host:7077"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(session)
