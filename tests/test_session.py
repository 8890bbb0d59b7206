from types import SimpleNamespace

import pytest

from mercato.session import shared_folder


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
