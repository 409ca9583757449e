"""Every library module imports on its own, without the check-tool folder or
the entry module."""

from __future__ import annotations

import importlib
import pkgutil
import subprocess
import sys

import lapak


def test_library_does_not_load_check_code():
    code = ("import sys, pkgutil, importlib, lapak\n"
            "for m in pkgutil.walk_packages(lapak.__path__, prefix='lapak.'):\n"
            "    importlib.import_module(m.name)\n"
            "bad = [n for n in sys.modules if n == '__spark_entry__' or n.startswith('_checks')]\n"
            "print(','.join(bad))\n")
    out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True)
    assert out.stdout.strip() == ""
