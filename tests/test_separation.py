"""The sales library works without its optional text operators."""

import pkgutil
import subprocess
import sys

import shelfline

IMPORT_ALL = """
import importlib, sys
sys.modules["shelfline.llm"] = None  # as if the package were not installed
for name in sys.argv[1:]:
    importlib.import_module(name)
"""


def test_nothing_else_needs_the_text_operators():
    modules = [m.name for m in pkgutil.walk_packages(shelfline.__path__, "shelfline.") if not m.name.startswith("shelfline.llm")]
    assert "shelfline.sources.files" in modules
    subprocess.run([sys.executable, "-c", IMPORT_ALL, *modules], check=True, cwd=shelfline.__path__[0] + "/..")
