"""Stage outputs with completion marks: the graph job resumes after a stop with the same edges."""

from __future__ import annotations

import os
from topiclinks.session import checkpoint_root, scale_settings


def _dumps(tmp_path):
    # Made-up dump rows for the test.
    page = tmp_path / "page.sql"
    page.write_text(
        "INSERT INTO `page` VALUES (1,0,'Alpha','',0,0,0.1,'20200101000000',NULL,11,10,'wikitext',NULL),"
        "(2,0,'Beta','',0,0,0.2,'20200101000000',NULL,12,10,'wikitext',NULL),"
        "(3,0,'B','',1,0,0.3,'20200101000000',NULL,13,10,'wikitext',NULL),"
        "(2,0,'Beta','',0,0,0.2,'20200101000000',NULL,12,10,'wikitext',NULL);\n"
        "INSERT INTO `page` VALUES (9,0,'Short',0);\n", encoding="utf-8")
    links = tmp_path / "links.sql"
    links.write_text("INSERT INTO `pagelinks` VALUES (1,0,'B',0),(1,0,'Beta',0),(2,0,'Alpha',0),(3,0,'Beta',0),"
                     "(2,0,'Nope',0),(2,0,'Beta',0);\n", encoding="utf-8")
    return str(page), str(links)


class _Conf:
    def __init__(self, refuse: bool):
        self.values, self.refuse = {}, refuse

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        if self.refuse:
            raise RuntimeError("cannot modify a core setting at runtime")
        self.values[key] = value


class _Context:
    def __init__(self, master):
        self.master, self.dir = master, None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = "file:" + path


class _Session:
    def __init__(self, master="local[2]", refuse=False, preset=None):
        self.conf, self.sparkContext = _Conf(refuse), _Context(master)
        if preset:
            self.conf.values["spark.checkpoint.dir"] = preset


def test_checkpoint_root_prefers_the_setting_and_falls_back_locally():
    assert checkpoint_root(_Session(preset="hdfs://nn/ckpt")) == "hdfs://nn/ckpt"
    local = _Session(refuse=True)
    root = checkpoint_root(local)
    assert os.path.isdir(root) and local.sparkContext.dir == "file:" + root
    assert checkpoint_root(local) == root
    try:
        checkpoint_root(_Session(master="yarn"))
        raise AssertionError("a cluster session without a checkpoint folder must be refused")
    except RuntimeError:
        pass


def test_scale_settings_grow_with_input():
    small = scale_settings(10 << 20)
    big = scale_settings(100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (128 << 20)
    assert big["spark.sql.files.maxPartitionBytes"] == str(128 << 20)
