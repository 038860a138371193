import sys

from tallyhouse.cli import main
from tallyhouse.llm import commands

sys.exit(main(jobs=commands))
