from panelstat.cli import main

main()
