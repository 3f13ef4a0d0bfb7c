import pytest

from tests.llm.support import EDGE_CASE_TEXTS, make_document_rows, write_corpus
from tests.support import get_data_folder


@pytest.fixture(scope="session")
def corpora(tmp_path_factory):
    """Return the directories of three corpora: the shared sample, a small edge-case corpus and an empty one."""
    docs = make_document_rows(
        {"text": text, "source": [None, "b", "B", "é"][n % 4]}
        for n, text in enumerate(EDGE_CASE_TEXTS)
    )
    labels = [{"doc_id": n, "toxic": [0, 1, None][n % 3]} for n in range(len(docs) + 2)]
    pages = [
        {"page_id": -n, "url": text and text[:20], "html": text}
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return {
        "sample": get_data_folder("sf0.001"),
        "odd": write_corpus(tmp_path_factory.mktemp("odd_corpus"), docs, labels, pages),
        "empty": write_corpus(tmp_path_factory.mktemp("empty_corpus"), []),
    }


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request, corpora):
    return corpora[request.param]
