from tabulon.cli import main

main()
