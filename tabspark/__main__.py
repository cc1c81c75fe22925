from tabspark.cli import main

main()
