from seedline.catalog import discover_jobs
from seedline.cli import main
from seedline.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
