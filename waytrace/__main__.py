from waytrace.cli import main

main()
