import pytest

from rxforge.llm.parcels import Post


@pytest.fixture
def pooled_parcels(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force `Post` to use pooled routing, which normally applies only to multi-gigabyte corpora."""
    monkeypatch.setattr(
        Post, "for_texts", classmethod(lambda cls, *_: cls(groups=7, fan_out=3))
    )
