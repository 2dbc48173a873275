import os
from pathlib import Path

import pytest

# Python workers import the package too.
ROOT = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
