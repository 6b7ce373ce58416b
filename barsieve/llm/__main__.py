from barsieve.cli import main
from barsieve.llm.inputs import SCHEMAS
from barsieve.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS, inputs=SCHEMAS)
