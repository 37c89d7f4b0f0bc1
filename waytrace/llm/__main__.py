from waytrace import cli, llm
from waytrace.llm import jobs

cli.main(package=llm, modules=[jobs])
