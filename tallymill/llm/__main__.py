"""Run a corpus job: `python -m tallymill.llm corpus <job> arguments...`."""

from tallymill.cli import main
from tallymill.llm import jobs

if __name__ == "__main__":
    main(modules={"corpus": jobs})
