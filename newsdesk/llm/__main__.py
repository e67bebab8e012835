from newsdesk.cli import main
from newsdesk.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
