import pytest

from tidyloom.llm import corpus
