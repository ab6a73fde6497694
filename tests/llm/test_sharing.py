"""Models reach workers that have no copy of the package."""

from __future__ import annotations

import subprocess
import sys
import tempfile

import pytest

from sightline.llm import byte_bpe, decontaminate, language_id, quality
from sightline.llm.textarrays import share, shared_value


@pytest.mark.parametrize(
    "kind", [byte_bpe.Ranks, decontaminate.ItemAutomaton, language_id.LanguageModel, quality.QualityModel]
)
def test_shared_classes_load_without_the_package(spark, kind):
    shared = share(spark, {"kind": kind})
    assert shared_value(shared)["kind"] is not None
    with tempfile.NamedTemporaryFile(suffix=".pickle") as f:
        f.write(shared.value)
        f.flush()
        paths = [p for p in sys.path if "site-packages" in p or "python" in p]
        code = f"import sys; sys.path += {paths!r}; import pickle; print(pickle.load(open({f.name!r}, 'rb'))['kind'].__name__)"
        code += "; assert 'sightline' not in sys.modules"
        done = subprocess.run([sys.executable, "-c", code], cwd="/", env={}, capture_output=True, text=True)
    assert done.stdout.strip() == kind.__name__, done.stderr
