from tabulon.llm.command import main

main()
